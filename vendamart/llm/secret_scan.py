"""Detect credentials using pattern matching and proximity.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong matches are
reported on their own. Weak matches, such as a username, a URL or a random-looking token, are common
in harmless text, so they are reported only if a complementary part occurs nearby in the same scope.
A scope is a paragraph or a section of a configuration file.

Only built-in expressions are used. The text is read once and never shuffled; only match lengths and
positions are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vendamart.llm.corpus import evaluate_once, select_texts
from vendamart.runtime import materialize


@dataclass(frozen=True)
class Detector:
    """A rule that assigns `role` to the leftmost, non-overlapping matches of `pattern`.

    A match containing the `strong` regex is always reported as `kind`. Otherwise, a match
    containing `weak` is reported as `weak_kind`, but only if linked to a complementary match.
    """

    role: str
    pattern: str
    kind: str | None = None
    strong: str = ""
    weak_kind: str | None = None
    weak: str = ""


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE = "[A-Za-z0-9+/_.=-]"
_KEYWORD = "(?i)(?:password|passwd|secret|token|api_?key)"
_URL = r"""[a-z]{2,12}+://[^\s"'<>]+"""
_SCOPE_END = r"\n[\x20\t\r]*(?=\n|\[[\w\x20.-]+\]\r?\n|---)"

DETECTORS = (
    Detector(
        "secret",
        f"{_KEYWORD}{_ASSIGNMENT}{_VALUE}+",
        kind="assign",
        strong=f"^{_KEYWORD}{_ASSIGNMENT}{_VALUE}{{8}}",
        weak_kind="short_secret",
        weak=f"^{_KEYWORD}{_ASSIGNMENT}{_VALUE}{{4}}",
    ),
    Detector("identifier", "AKIA[A-Z0-9]{12,}", kind="access"),
    Detector("secret", "[0-9a-f]{32,}", kind="hex"),
    Detector(
        "secret",
        "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}",
        weak_kind="opaque_token",
        weak="^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])",
    ),
    Detector(
        "identifier",
        rf"(?i)(?<![a-z])(?:user(?:_?name)?|login|(?:client|app|key|account)_?s?id){_ASSIGNMENT}[\w.@-]+",
        weak_kind="identifier",
    ),
    Detector(
        "endpoint",
        rf"(?i)(?<![a-z])(?:{_URL}|(?:host|server|endpoint){_ASSIGNMENT}[\w.:/-]+)",
        weak_kind="endpoint",
    ),
)
STRONG_KINDS = tuple(detector.kind for detector in DETECTORS if detector.kind)
KINDS = (
    *STRONG_KINDS,
    *(detector.weak_kind for detector in DETECTORS if detector.weak_kind),
)


def scan_secrets(docs: DataFrame, reach: int = 200) -> DataFrame:
    """Return each row's `doc_id` and `spans` (`kind`, `start`, `end`), sorted by start, then kind.

    Offsets are zero-based code points and `end` is exclusive. Two matches are linked if exactly one
    is a secret and they share a scope, do not overlap and are at most `reach` characters apart.

    A null or empty text has no spans. Each row is scanned independently, regardless of its id.
    """
    scanned = materialize(
        select_texts(docs).select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            _find_all_matches().alias("matches"),
        )
    )
    matches = materialize(_locate_matches(scanned))
    kind_order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).alias(
        "order"
    )
    findings = (
        matches.filter("is_strong")
        .select("row", "kind", "start", "end")
        .union(_find_linked_weak_matches(matches, reach))
        .groupBy("row")
        .agg(
            F.sort_array(
                F.collect_set(F.struct("start", kind_order, "end", "kind"))
            ).alias("spans")
        )
    )
    spans = F.transform(
        F.coalesce("spans", F.array()),
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return scanned.join(findings, "row", "left").select("doc_id", spans.alias("spans"))


def _find_all_matches() -> Column:
    """Return all matches. Detectors that depend on a secret run only if the text contains one."""
    unconditional = [d for d in DETECTORS if d.kind or d.role == "secret"]
    dependent = [d for d in DETECTORS if d not in unconditional] + [
        Detector("scope", _SCOPE_END)
    ]
    match_arrays = [
        _find_detector_matches(d, i) for i, d in enumerate(unconditional + dependent)
    ]

    def add_dependent_matches(matches: Column) -> Column:
        has_secret = F.exists(
            matches, lambda m: (m["role"] == "secret") & m["kind"].isNotNull()
        )
        return F.when(
            has_secret, F.concat(matches, *match_arrays[len(unconditional) :])
        ).otherwise(matches)

    return evaluate_once(
        F.concat(*match_arrays[: len(unconditional)]), add_dependent_matches
    )


def _find_detector_matches(detector: Detector, detector_id: int) -> Column:
    """Return a detector's matches, each with its kind, length and `gap` from the previous match."""

    def to_struct(match: Column, index: Column, gaps: Column) -> Column:
        kind = F.lit(None).cast("string")
        for name, pattern in (
            (detector.weak_kind, detector.weak),
            (detector.kind, detector.strong),
        ):
            if name:
                kind = F.when(match.rlike(pattern), name).otherwise(kind)
        return F.struct(
            F.lit(detector_id).alias("detector"),
            index.alias("place"),
            F.lit(detector.role).alias("role"),
            kind.alias("kind"),
            F.length(gaps[index]).alias("gap"),
            F.length(match).alias("length"),
        )

    def to_structs(matches: Column) -> Column:
        gaps = F.when(F.size(matches) > 0, F.split("text", detector.pattern))
        return evaluate_once(
            gaps, lambda arr: F.transform(matches, lambda m, i: to_struct(m, i, arr))
        )

    return evaluate_once(
        F.regexp_extract_all("text", F.lit(detector.pattern), 0), to_structs
    )


def _locate_matches(scanned: DataFrame) -> DataFrame:
    """Return one row per classified match with its offsets and scope, windowing by document."""
    detector_window = Window.partitionBy("row", "detector").orderBy("place")
    doc_window = Window.partitionBy("row").orderBy("start")
    return (
        scanned.select("row", F.inline("matches"))
        .repartition("row")
        .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(detector_window))
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn("scope", F.count_if(F.col("role") == "scope").over(doc_window))
        .filter("kind IS NOT NULL")
        .select(
            "row",
            "scope",
            "kind",
            "start",
            "end",
            (F.col("role") == "secret").alias("is_secret"),
            F.col("kind").isin(*STRONG_KINDS).alias("is_strong"),
        )
    )


def _find_linked_weak_matches(matches: DataFrame, reach: int) -> DataFrame:
    """Return weak matches with a complementary match within `reach`, using a binned range join.

    Each bin holds only a few matches, so the join stays linear even for texts with many matches.
    """

    def explode_bins(margin: int) -> Column:
        lower = F.col("start") - margin
        upper = F.col("end") + margin
        return F.explode(
            F.sequence(*(F.floor(pos / (reach + 1)) for pos in (lower, upper)))
        )

    weak = (
        matches.filter("NOT is_strong")
        .withColumn("cell", explode_bins(reach))
        .alias("weak")
    )
    other = matches.withColumn("cell", explode_bins(0)).alias("other")
    join_condition = F.expr(
        f"""weak.row = other.row AND weak.scope = other.scope AND weak.cell = other.cell
        AND weak.is_secret <> other.is_secret
        AND greatest(other.start - weak.end, weak.start - other.end) BETWEEN 0 AND {reach:d}"""
    )
    return weak.join(other, join_condition, "left_semi").select(
        "row", "kind", "start", "end"
    )
