"""Filtering URLs by rules, and where no rule fits, by trust and distrust that spread over links between hosts.

Trust is a personalised PageRank from trusted hosts: what good hosts link to is likely good. Distrust starts at blocked
hosts and runs against the links: what links to bad hosts is likely bad, while being linked from them proves nothing.

A blocked host's distrust is split among all that link to it, so the larger a link farm, the less each member has.
Verdicts therefore go by exposure: the part of a PageRank from the host itself that ends on blocked hosts. It depends
only on where the host's links lead, and not on how many others link there too.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstar.llm.jobs import Steps, stored, text_or_empty
from tripstar.operators.relational import aggregate_for_skew_join, union_all

ALLOW, BLOCK = "allow", "block"

# Marks exposure while it spreads, as the two verdicts mark trust and distrust.
_EXPOSED = "exposed"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# Comments and scripts are matched only so as to skip them.
_ANCHOR_TAG = r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|a(\s[^<>]*+))"
_LINKED_HOST = r"""(?i)\shref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s]+)"""
_NOT_ENDORSED = r"""(?i)\srel\s*=\s*["']?[\w ]*\b(?:nofollow|sponsored|ugc)\b"""


@dataclass(frozen=True)
class UrlRule:
    """Fits a lower-case host and all its subdomains, where the URL's path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK) or not self.host:
            raise ValueError(
                f"a rule needs a host and the verdict {ALLOW} or {BLOCK}: {self}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class PropagationConfig:
    """How scores spread and what they mean. Each seed starts with a score of 1, however many seeds there are.

    A host is blocked if its exposure is at least ``min_distrust`` and more than ``trust_weight`` times its trust. Its
    exposure is at least ``damping * (1 - damping)`` times the share of its links that go to blocked seeds.
    Scores travel until damping has left at most ``tolerance`` of each seed's, so the number of steps doesn't depend on
    the crawl, and hosts elsewhere in it don't change a verdict.
    """

    damping: float = 0.85
    tolerance: float = 0.01
    min_distrust: float = 0.01
    trust_weight: float = 1.0

    def __post_init__(self) -> None:
        if not 0 <= self.damping < 1 or self.tolerance <= 0:
            raise ValueError(f"{self} would never settle")


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and a ``/``, ``?`` or ``#``, with A to Z lower-cased; else empty."""
    return _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH, 1))


def url_path(url: Column) -> Column:
    return F.regexp_extract(url, _HOST_AND_PATH, 2)


def apply_rules(
    pages: DataFrame, rules: Sequence[UrlRule], url_col: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, and the ``rule`` and ``verdict`` of the longest rule that fits; of equals, the first."""
    url = text_or_empty(url_col)
    host = F.col("host")
    path = F.col("path")
    name = verdict = F.when(F.lit(False), "")
    for rule in sorted(rules, key=lambda rule: -len(rule.name)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(
            rule.path
        )
        name = name.when(fits, rule.name)
        verdict = verdict.when(fits, rule.verdict)
    located = pages.withColumns({"host": url_host(url), "path": url_path(url)})
    return located.withColumns({"rule": name, "verdict": verdict})


def extract_host_links(
    pages: DataFrame, url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """The distinct (``source``, ``target``) of links between different hosts, but for those that disown the target."""
    tags = F.regexp_extract_all(html_col, F.lit(_ANCHOR_TAG), 1)
    return (
        pages.select(
            url_host(text_or_empty(url_col)).alias("source"),
            F.explode(tags).alias("tag"),
        )
        .filter(F.col("tag").contains("//") & ~F.col("tag").rlike(_NOT_ENDORSED))
        .select(
            "source",
            _ascii_lower(F.regexp_extract("tag", _LINKED_HOST, 1)).alias("target"),
        )
        .filter("source != '' AND target != '' AND source != target")
        .distinct()
    )


def seeds_from_rules(ruled: DataFrame) -> DataFrame:
    """The (``host``, ``verdict``) of each host for most of whose pages the rules give that verdict."""
    majority = {
        verdict: 2 * F.count_if(F.col("verdict") == verdict) > F.count("*")
        for verdict in (ALLOW, BLOCK)
    }
    verdict = F.when(majority[ALLOW], ALLOW).when(majority[BLOCK], BLOCK)
    return (
        ruled.filter("host != ''")
        .groupBy("host")
        .agg(verdict.alias("verdict"))
        .dropna()
    )


def compute_host_scores(
    links: DataFrame,
    seeds: DataFrame,
    propagation: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """The ``trust``, ``distrust`` and ``exposure`` of each ``host`` reached from ``seeds`` (``host``, ``verdict``).

    In each step a host keeps ``1 - damping`` of the score that has just arrived, and shares the rest equally among its
    next hosts, if it has any. Exposure isn't shared: each linking host gets all the rest, divided by the number of its
    own links. All three take their steps in the same jobs, and only from the hosts last reached.
    """
    keys = ["host", "verdict"]
    forward = F.struct(
        F.lit(ALLOW).alias("verdict"),
        F.col("source").alias("host"),
        F.col("target").alias("next"),
    )
    backward = F.struct(
        F.lit(BLOCK).alias("verdict"),
        F.col("target").alias("host"),
        F.col("source").alias("next"),
    )
    with Steps(links.sparkSession) as steps:
        edges = steps.store(links.select(F.inline(F.array(forward, backward))))
        shares = aggregate_for_skew_join(
            edges, keys, (propagation.damping / F.count("*")).alias("share")
        )
        edges = steps.store(edges.join(shares, keys))
        turned = {
            "host": F.col("next"),
            "next": F.col("host"),
            "verdict": F.lit(_EXPOSED),
        }
        edges = union_all(
            [edges, edges.filter(F.col("verdict") == ALLOW).withColumns(turned)]
        )
        kinds = F.when(F.col("verdict") == BLOCK, F.lit([BLOCK, _EXPOSED])).otherwise(
            F.array("verdict")
        )
        starts = seeds.select("host", F.explode(kinds).alias("verdict"))
        arrivals = [
            steps.store(starts.dropna().distinct().withColumn("score", F.lit(1.0)))
        ]
        under_way = propagation.damping
        while under_way > propagation.tolerance and not arrivals[-1].isEmpty():
            passed = edges.join(arrivals[-1], keys).groupBy(
                F.col("next").alias("host"), "verdict"
            )
            arrivals.append(
                steps.store(
                    passed.agg(F.sum(F.col("score") * F.col("share")).alias("score"))
                )
            )
            under_way *= propagation.damping

        def kept(verdict: str) -> Column:
            return (1 - propagation.damping) * F.sum(
                F.when(F.col("verdict") == verdict, F.col("score")).otherwise(0.0)
            )

        scores = (
            kept(ALLOW).alias("trust"),
            kept(BLOCK).alias("distrust"),
            kept(_EXPOSED).alias("exposure"),
        )
        return stored(union_all(arrivals).groupBy("host").agg(*scores))


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    seeds: DataFrame | None = None,
    propagation: PropagationConfig = PropagationConfig(),
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, the three ``host_scores``, and a ``verdict`` for every page.

    A rule's verdict is final. Elsewhere the host's scores decide, and a host that no score reaches is allowed. The
    seeds are the hosts that the rules mostly allow or block, and ``seeds``, which is the place for long host lists.
    A null URL, or one without ``://``, has an empty host and path, links nowhere and is allowed. Null html has no
    links. Repeated rows stay, but a link counts once. An empty table gives no rows.
    """
    ruled = apply_rules(pages, rules, url_col)
    all_seeds = union_all(
        [seeds_from_rules(ruled), *([] if seeds is None else [seeds])]
    )
    scores = compute_host_scores(
        extract_host_links(pages, url_col, html_col), all_seeds, propagation
    )
    filled = {
        name: F.coalesce(name, F.lit(0.0)) for name in ("trust", "distrust", "exposure")
    }
    trust = filled["trust"]
    exposure = filled["exposure"]
    suspect = (exposure >= propagation.min_distrust) & (
        exposure > propagation.trust_weight * trust
    )
    verdict = F.coalesce("verdict", F.when(suspect, BLOCK).otherwise(ALLOW))
    scored = ruled.drop(*filled).join(scores, "host", "left")
    return scored.withColumns(filled | {"verdict": verdict})
