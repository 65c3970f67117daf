"""Judge URLs by rules, and those without a rule by how accepted and rejected URLs are spelt.

The URLs that rules decide train two character models. Each gives the probability of a
character after up to ``ORDER`` characters before it; contexts that were seen little lean on
shorter ones (Witten-Bell smoothing). A URL's score is the mean log-likelihood ratio of
its characters, and the threshold lies between the mean scores of both groups.
All steps are joins and aggregates over tables of distinct character runs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.staging import stored

ORDER = 4

#: Marks before and after a URL, so that its first and last characters have a context.
BEGIN, END = "\u0002", "\u0003"


@dataclass(frozen=True)
class Rule:
    """Allows or blocks a host with all its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def first_rule(rules: list[Rule], host: Column, path: Column) -> Column:
    """Name and verdict of the longest rule that fits, as a struct; null if none does."""
    fits = [F.when(((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path),
                   F.struct(F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("verdict")))
            for r in sorted(rules, key=lambda r: (-len(r.name), r.name))]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def _probability(runs: DataFrame, count: str, order: int, shorter: DataFrame | None) -> DataFrame:
    """(run, p): the smoothed probability of each run's last character after the characters before it."""
    own = runs.groupBy(F.right("gram", F.lit(order + 1)).alias("run")).agg(F.sum(count).alias("n")).withColumn(
        "context", F.substring("run", 1, order))
    contexts = own.groupBy("context").agg(F.sum("n").alias("all"), F.count_if(F.col("n") > 0).alias("kinds"))
    own = own.join(contexts, "context")
    if shorter is None:
        lower = F.lit(1 / 256)
    else:
        shorter = shorter.select(F.col("run").alias("short"), F.col("p").alias("short_p"))
        own = own.join(shorter, F.right("run", F.lit(order)) == F.col("short"))
        lower = F.col("short_p")
    seen = F.col("all") + F.col("kinds")
    return own.select("run", F.when(seen > 0, (F.col("n") + F.col("kinds") * lower) / seen).otherwise(lower).alias("p"))


def judge_urls(pages: DataFrame, rules: list[Rule], id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """A verdict (allow or block) for every page: its rule's, else that of the character models.

    Returns the id, ``host``, ``path``, ``rule`` (null if none fits), ``verdict`` and ``score`` (above 0: spelt
    like accepted URLs). Without both accepted and rejected URLs to learn from, pages without
    a rule are allowed. Repeated rows and ids stay as they are.
    """
    host, path = url_parts(F.col(url_column))
    parsed = pages.select(F.col(id_column).alias("id"), host.alias("host"), path.alias("path"))
    parsed = parsed.select("*", first_rule(rules, F.col("host"), F.col("path")).alias("found"), F.concat("host", "path").alias("address"))
    # The models see each address once per distinct spelling, with the number of its pages.
    addresses = stored(parsed.groupBy("address").agg(
        F.count_if(F.col("found.verdict") == "allow").alias("accepted"),
        F.count_if(F.col("found.verdict") == "block").alias("rejected")), "addresses")
    padded = F.concat(F.lit(BEGIN * ORDER), "address", F.lit(END))
    places = F.sequence(F.lit(1), F.length("address") + 1)
    grams = addresses.withColumn("padded", padded).withColumn("at", F.explode(places)).select(
        "address", "accepted", "rejected", F.col("padded").substr(F.col("at"), F.lit(ORDER + 1)).alias("gram"))
    runs = stored(grams.groupBy("gram").agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected")), "runs")
    models = {}
    for count in ("accepted", "rejected"):
        model = None
        for order in range(ORDER + 1):
            model = _probability(runs, count, order, model)
        models[count] = model.select(F.col("run").alias("gram"), F.col("p").alias(count))
    ratio = models["accepted"].join(models["rejected"], "gram").select("gram", F.log(F.col("accepted") / F.col("rejected")).alias("ratio"))
    scores = grams.select("address", "gram").join(stored(ratio, "ratios"), "gram").groupBy("address").agg(F.avg("ratio").alias("score"))
    scores = stored(addresses.join(scores, "address"), "scores")
    mean = lambda count: F.sum(F.col("score") * F.col(count)) / F.nullif(F.sum(count), F.lit(0))
    accepted, rejected = scores.agg(mean("accepted"), mean("rejected")).first()
    known = accepted is not None and rejected is not None
    score = F.col("score") - F.lit((accepted + rejected) / 2) if known else F.lit(0.0)
    judged = parsed.join(scores.select("address", score.alias("score")), "address")
    return judged.select(
        F.col("id").alias(id_column), "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(F.col("score") >= 0, "allow").otherwise("block")).alias("verdict"), "score")
