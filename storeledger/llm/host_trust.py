"""Verdicts on URLs from rules, and from trust and distrust that spread over links between hosts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeledger.llm.storage import checkpointed

#: Share of trust that follows links in each round.
DAMPING = 0.85
#: Scores have settled when ``ROUNDS`` more rounds move less than this in all (each kind's scores sum to one at most) and reach no new host.
TOLERANCE, ROUNDS = 0.0001, 5


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands after the first ``://``: the lower-cased host, and the path up to a query or fragment."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return _ascii_lower(part(1)), part(2)


def _spread(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Personalised PageRank of trust along links and of distrust against them: ``kind``, ``host``, ``score``."""
    both = links.select(F.lit("allow").alias("kind"), "source", "target", "n").union(
        links.select(F.lit("block"), F.col("target"), F.col("source"), "n")
    )
    total = both.groupBy("kind", "source").agg(F.sum("n").alias("total"))
    shares = checkpointed(both.join(total, ["kind", "source"]).selectExpr("kind", "source", "target", "n / total as share"))
    seeds = checkpointed(seeds)
    scores, settled = seeds, False
    while not settled:
        before = scores
        for _ in range(ROUNDS):
            moved = shares.join(scores.withColumnRenamed("host", "source"), ["kind", "source"])
            moved = moved.select("kind", F.col("target").alias("host"), (DAMPING * F.col("score") * F.col("share")).alias("score"))
            back = seeds.withColumn("score", (1 - DAMPING) * F.col("score"))
            scores = moved.union(back).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        scores = checkpointed(scores)
        change = scores.union(before.withColumn("score", -F.col("score"))).groupBy("kind", "host").agg(F.sum("score").alias("c"), F.count("*").alias("n"))
        moved_in_all, new = change.agg(F.sum(F.abs("c")), F.count_if(F.col("n") == 1)).first()
        settled = not new and (moved_in_all or 0) < TOLERANCE
    return scores


def url_verdicts(pages: DataFrame, rules: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Allow or block each page by the longest fitting rule, or else by its host's place in the link graph.

    ``pages`` has ``page_id``, ``url`` and ``html``, ``rules`` has ``host``, ``path`` and ``verdict``
    (allow or block); other columns are ignored. A rule fits its host and all subdomains, for
    paths that start with its own. Hosts with allowed pages are seeds of trust, which
    follows links; hosts with blocked pages are seeds of distrust, which goes from a
    page's target back to those that link to it. A host is blocked when distrust makes up more
    than ``threshold`` of both. Hosts that neither reaches are allowed.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (host and path, or NULL) and ``verdict``, one row for
    each input row. A NULL url, or one without ``://``, has an empty host and path.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"), "html")
    places = urls.groupBy("host", "path").agg(F.count("*").alias("n"))
    labels = F.split("host", r"\.")
    endings = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    rules = rules.select(F.col("host").alias("ending"), F.col("path").alias("prefix"), F.col("verdict").alias("ruled")).distinct()
    fits = places.select("host", "path", F.explode(endings).alias("ending")).join(rules, "ending").where(F.expr("startswith(path, prefix)"))
    rule = F.concat("ending", "prefix")
    fits = fits.groupBy("host", "path").agg(F.max(F.struct(F.length(rule), rule.alias("rule"), "ruled")).alias("r"))
    places = checkpointed(places.join(fits.select("host", "path", "r.rule", "r.ruled"), ["host", "path"], "left"))

    hrefs = F.explode(F.regexp_extract_all("html", F.lit(r"""(?i)href=["']?([a-z]+://[^"'\s>]+)"""), 1))
    links = urls.where("host <> ''").select(F.col("host").alias("source"), hrefs.alias("href"))
    links = links.select("source", host_and_path(F.col("href"))[0].alias("target")).where("source <> target and target <> ''")
    links = links.groupBy("source", "target").agg(F.count("*").alias("n"))
    ruled = places.where("ruled is not null and host <> ''").groupBy(F.col("ruled").alias("kind"), "host").agg(F.sum("n").alias("n"))
    totals = ruled.groupBy("kind").agg(F.sum("n").alias("total"))
    seeds = ruled.join(totals, "kind").selectExpr("kind", "host", "n / total as score")

    score = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0))
    hosts = _spread(links, seeds).groupBy("host").agg(score("allow").alias("trust"), score("block").alias("distrust"))
    blocked = F.col("distrust") > threshold * (F.col("trust") + F.col("distrust"))
    places = places.join(hosts, "host", "left").select(
        "host", "path", "rule", F.coalesce("ruled", F.when(blocked, "block").otherwise("allow")).alias("verdict"), "trust", "distrust"
    )
    return urls.drop("html").join(places, ["host", "path"]).select("page_id", "host", "path", "rule", "verdict", "trust", "distrust")
