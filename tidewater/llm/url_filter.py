"""Filtering of web addresses by rules and by a character language model.

Rules on hosts and paths decide what they fit. Their verdicts also teach two
Markov models over the characters of an address, one for accepted and one for
rejected addresses. The order of the models varies: a character is predicted
from the longest context before it, up to four characters, that training saw
often enough, smoothed by the shorter ones. An address that no rule fits is
judged by the difference of its log-likelihoods per character. The cut-off is
the one that errs least on ruled addresses kept out of the training.

Only DataFrame functions are used, so everything runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.window import Window

from tidewater.sources.stages import StageStore

RULES = (
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
)
SYMBOLS = 40
MOST_CONTEXT = 4
# A context counts if this share of all trained characters follows it. So at most
# 1 / LEAST_SHARE contexts of each length count, whatever the number of addresses.
LEAST_SHARE = 0.001
SMOOTHING = 4.0
HELD_OUT = 5
STEPS = 50


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """Per row of ``pages`` (page_id, url): host, path, rule, verdict, score.

    host: after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in
    lower case; path: from there up to ``?``, ``#`` or the end; both are empty
    without ``://``. rule: the longest that fits, else null; it fits its host
    and all subdomains if the path starts with the rule's. verdict: allow or
    block, by the rule or else by the model. score: likelihood difference per
    character, positive if the address resembles accepted ones; null without
    any character, which is blocked unless a rule allows it. Without ruled
    addresses of both kinds the model allows everything. Other columns are
    ignored.
    """
    store = StageStore(pages.sparkSession, "url-filter")
    at = F.instr("url", "://")
    rest = F.when(at > 0, F.expr("substr(url, instr(url, '://') + 3)")).otherwise("")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    parts = pages.select("page_id", "url", F.coalesce(rest, F.lit("")).alias("rest")).select(
        "page_id", "url", F.translate(F.regexp_extract("rest", "^[^/?#]*", 0), upper, upper.lower()).alias("host"),
        F.regexp_extract("rest", "^[^/?#]*([^?#]*)", 1).alias("path"))
    rule = fitting_rule(F.col("host"), F.col("path"), rules)
    judged = parts.withColumn("rule", rule["rule"]).withColumn("ruled", rule["verdict"])

    distinct = judged.where("url <> ''").groupBy("url").agg(F.first("ruled").alias("ruled"))
    held_out = F.pmod(F.xxhash64("url"), F.lit(HELD_OUT)) == 0
    urls = store.put("urls", distinct.select(F.monotonically_increasing_id().alias("id"), "url", "ruled",
                                             held_out.alias("held_out")))
    scores = store.put("scores", _scores(urls, store))
    allowed = F.col("score") >= F.col("cut")
    found = urls.join(scores, "id").select("url", "score")
    return (judged.join(found, "url", "left").join(F.broadcast(_cut(scores)))
            .select("page_id", "host", "path", "rule",
                    F.coalesce("ruled", F.when(F.coalesce(allowed, F.lit(False)), "allow").otherwise("block"))
                    .alias("verdict"), "score"))


def fitting_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """A struct of the longest fitting rule and its verdict; null if none fits."""
    found = F.lit(None)
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, tail = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + tail)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _scores(urls: DataFrame, store: StageStore) -> DataFrame:
    """id, ruled, held_out and score: the mean log-likelihood difference of its characters."""
    # Forty symbols at most: a-z, 0 for digits, common marks, ~ for the rest, ^ before the start.
    plain = F.regexp_replace(F.regexp_replace(F.lower("url"), "[0-9]", "0"), "[^a-z0/:._?=&#%+-]", "~")
    padded = F.concat(F.lit("^" * MOST_CONTEXT), plain)
    # Each character with those before it, found in one pass over the address, however long.
    ends = F.regexp_extract_all(padded, F.lit("(?=(.{%d}))" % (MOST_CONTEXT + 1)), 1)
    grams = F.array(*[F.right("end", F.lit(length)) for length in range(1, MOST_CONTEXT + 2)])
    rows = urls.select("id", "ruled", "held_out", F.explode(ends).alias("end"))
    rows = rows.select("id", "ruled", "held_out", F.explode(grams).alias("gram"))
    # The model has at most (1 + MOST_CONTEXT / LEAST_SHARE) * SYMBOLS rows.
    return (rows.join(F.broadcast(_model(rows, store)), "gram").groupBy("id", "ruled", "held_out")
            .agg((F.sum("gain") / F.count_if(F.length("gram") == 1)).alias("score")))


def _model(rows: DataFrame, store: StageStore) -> DataFrame:
    """gram, gain: what its last character adds to the score beyond a context shorter by one.

    A gain is how much likelier accepted addresses continue a context by a
    character. Summed over all contexts that count, the differences leave the
    gain of the longest one.
    """
    trained = ~F.col("held_out")
    counts = rows.groupBy("gram").agg(*[
        F.sum(F.when(trained & (F.col("ruled") == kind), 1.0).otherwise(0.0)).alias(kind)
        for kind in ("allow", "block")])
    counts = store.put("grams", counts.withColumn("context", F.expr("left(gram, length(gram) - 1)")))
    contexts = counts.groupBy("context").agg(F.sum("allow").alias("allow_all"), F.sum("block").alias("block_all"))
    seen = F.col("allow_all") + F.col("block_all")
    # One row; a table without any addresses has none.
    everything = contexts.where("context = ''").select(seen.alias("everything"))
    contexts = (contexts.join(F.broadcast(everything))
                .where((F.col("context") == "") | (seen > LEAST_SHARE * F.col("everything"))).drop("everything"))
    known = store.put("known", counts.join(contexts, "context"))

    def smoothed(kind: str, shorter: Column) -> Column:
        return (F.col(kind) + SMOOTHING * shorter) / (F.col(f"{kind}_all") + SMOOTHING)

    level = known.where("length(gram) = 1").select(
        "gram", *[smoothed(kind, F.lit(1 / SYMBOLS)).alias(kind) for kind in ("allow", "block")], F.lit(0.0).alias("base"))
    gain = F.log("allow") - F.log("block")
    model = level.select("gram", gain.alias("gain"))
    for length in range(2, MOST_CONTEXT + 2):
        shorter = level.select(F.col("gram").alias("ending"), F.col("allow").alias("allow_less"),
                               F.col("block").alias("block_less"), gain.alias("base"))
        level = (known.where(F.length("gram") == length).withColumn("ending", F.expr("substring(gram, 2)"))
                 .join(shorter, "ending")
                 .select("gram", *[smoothed(kind, F.col(f"{kind}_less")).alias(kind) for kind in ("allow", "block")],
                         "base"))
        model = model.union(level.select("gram", gain - F.col("base")))
    return model


def _cut(scores: DataFrame) -> DataFrame:
    """One row: the score from which addresses are allowed, least wrong on held-out ones.

    Accepted and rejected addresses count alike, whatever their numbers.
    """
    tested = scores.where("held_out and ruled is not null")
    steps = tested.groupBy(F.floor(F.col("score") * STEPS).alias("step")).agg(
        F.count_if(F.col("ruled") == "allow").alias("allow"), F.count_if(F.col("ruled") == "block").alias("block"))
    below = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()

    def share_below(kind: str) -> Column:
        """Null if no address is of this kind."""
        return F.try_divide(F.coalesce(F.sum(kind).over(below), F.lit(0)), F.sum(kind).over(everything))

    best = steps.select("step", (share_below("allow") - share_below("block")).alias("wrong")).where("wrong is not null")
    return best.agg(F.coalesce(F.min_by("step", F.struct("wrong", "step")) / STEPS,
                               F.lit(float("-inf"))).alias("cut"))
