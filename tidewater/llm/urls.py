"""Accept or reject URLs by rules and by two character language models.

Fixed rules decide some URLs by host and path. Those URLs also teach two
variable-order Markov models, one of accepted and one of rejected addresses. A URL
without a rule is judged by how much likelier its characters are under the first
model, per character; the limit is calibrated on URLs that the models did not see.

The models are tables of character sequences with their counts over all URLs. They
grow with the corpus and are joined, never held on one machine.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.runtime import checkpoint_root
from tidewater.sources.tables import read_table

#: Rule text (host and path) and verdict.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Characters of context at most.
ORDER = 4


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of the column ``url``; both empty without "://"."""
    rest = F.when(F.contains(url, F.lit("://")), F.expr(f"substring({url}, locate('://', {url}) + 3)")).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def matching_rule(host: str, path: str, rules: dict[str, str]) -> Column:
    """The longest rule that fits the columns ``host`` (itself or a subdomain) and ``path`` (from its start)."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, start = rule.partition("/")
        fits = ((F.col(host) == domain) | F.endswith(F.col(host), F.lit("." + domain))) & F.startswith(F.col(path), F.lit(slash + start))
        found = F.when(fits, rule).otherwise(found)
    return found


def _windows(urls: DataFrame, url: str) -> DataFrame:
    """Each character of each URL with ORDER characters before it, as column ``window``; an end mark closes the URL."""
    chars = F.split(F.concat(F.lit("\x02" * ORDER), F.lower(url), F.lit("\x03")), "")
    return urls.withColumn("_chars", chars).withColumn("window", F.explode(F.expr(f"transform(sequence(1, size(_chars) - {ORDER}), i -> array_join(slice(_chars, i, {ORDER + 1}), ''))"))).drop("_chars")


def _window_scores(windows: DataFrame, counts: DataFrame) -> DataFrame:
    """Log-likelihood difference of every distinct ``window`` under the two models.

    ``counts``: window, ``good`` and ``bad`` occurrences. Probabilities are
    interpolated from no context to ORDER characters: a context that many different
    characters followed trusts the shorter one more (Witten and Bell).
    """
    orders = F.explode(F.expr(f"sequence(0, {ORDER})"))
    grams = counts.withColumn("k", orders).groupBy(F.expr("right(window, k + 1)").alias("gram")).agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")).checkpoint()
    sums = [F.sum("good").alias("n_good"), F.sum("bad").alias("n_bad"), F.count_if(F.col("good") > 0).alias("t_good"), F.count_if(F.col("bad") > 0).alias("t_bad")]
    contexts = grams.where("length(gram) > 1").groupBy(F.expr("left(gram, length(gram) - 1)").alias("context")).agg(*sums)
    # the empty context belongs to every window, so its few numbers are constants
    empty = grams.where("length(gram) = 1").agg(*sums).first()
    each = (
        windows.select("window").distinct().withColumn("k", orders)
        .withColumn("gram", F.expr("right(window, k + 1)"))
        # without a context there is nothing to look up; a key that is too long to be found spreads these rows
        .withColumn("context", F.expr("if(k = 0, concat(window, window), left(gram, k))"))
        .join(grams, "gram", "left")
        .join(contexts, "context", "left")
    )
    for name in ("n_good", "n_bad", "t_good", "t_bad"):
        each = each.withColumn(name, F.when(F.col("k") == 0, F.lit(empty[name] or 0)).otherwise(F.coalesce(name, F.lit(0))))
    steps = F.array_sort(F.collect_list(F.struct("k", F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("bad", F.lit(0)).alias("bad"), "n_good", "n_bad", "t_good", "t_bad")))

    def chance(kind: str) -> str:
        return f"aggregate(steps, double(1.0 / 65536), (p, s) -> if(s.n_{kind} = 0, p, (s.{kind} + s.t_{kind} * p) / (s.n_{kind} + s.t_{kind})))"

    return each.groupBy("window").agg(steps.alias("steps")).select("window", F.expr(f"ln({chance('good')}) - ln({chance('bad')})").alias("gain"))


def judge_urls(urls: DataFrame, rules: dict[str, str], key: str = "page_id", wrong: float = 0.02) -> DataFrame:
    """Judge every row of ``urls`` (``key``, url); keys are unique.

    Returns the key, ``host``, ``path``, ``rule`` (the one that decided, or null),
    ``verdict`` (allow or block) and ``score``, the mean gain in log-likelihood per
    character. Without a rule, a URL is blocked when it scores below the limit that
    rejects a share ``wrong`` of unseen accepted URLs, or below even odds if that
    limit is higher. A null or empty URL, or rules that accept or reject none, leave
    nothing to compare: such a URL is allowed.
    """
    checkpoint_root(urls.sparkSession)
    host, path = host_and_path("url")
    verdicts = reduce(lambda done, rule: F.when(F.col("rule") == rule, rules[rule]).otherwise(done), rules, F.lit(None).cast("string"))
    rows = urls.select(key, "url").withColumns({"host": F.coalesce(host, F.lit("")), "path": F.coalesce(path, F.lit(""))})
    rows = rows.withColumn("rule", matching_rule("host", "path", rules)).withColumn("ruled", verdicts)
    rows = rows.withColumn("unseen", F.pmod(F.xxhash64("url"), F.lit(5)) == 0)
    windows = _windows(rows.where("url != ''"), "url")
    good, bad = F.count_if(F.col("ruled") == "allow"), F.count_if(F.col("ruled") == "block")
    counts = windows.where("ruled is not null and not unseen").groupBy("window").agg(good.alias("good"), bad.alias("bad"))
    scores = windows.join(_window_scores(windows, counts), "window").groupBy(key).agg(F.avg("gain").alias("score"))
    scored = rows.join(scores, key, "left").checkpoint()
    known = {r[0] for r in scored.where("ruled is not null").select("ruled").distinct().collect()}
    limit = scored.where("unseen and ruled = 'allow'").agg(F.percentile_approx("score", wrong, 10_000)).first()[0]
    limit = min(0.0, limit) if limit is not None else 0.0
    judged = F.when((F.col("score") < limit) & F.lit({"allow", "block"} <= known), "block").otherwise("allow")
    return scored.select(key, "host", "path", "rule", F.coalesce("ruled", judged).alias("verdict"), "score")


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which pages to keep by their address."""
    return judge_urls(read_table(spark, sf_dir, "pages", ["page_id", "url"]), RULES)
