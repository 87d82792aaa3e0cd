"""Secret scan with corpus-wide ownership frequency.

Candidates are credential-shaped spans of a text. The hash of each candidate's
value is counted over the corpus by distinct repositories and owners: a value
that many owners hold is a copied example, one that few owners hold looks like a
live credential. Assignments, access keys and long hexadecimal strings are always
reported; other random-looking tokens unless they are widely copied.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import earlier, let
from ledgerline.sources.workspace import RunFolder

#: kind, pattern, group holding the secret value, least length of that group.
PATTERNS = (
    (
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
    # Mixed-case tokens with digits, as random keys have.
    (
        "owned",
        r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*[0-9])(?=[a-z0-9_-]*[A-Z])(?=[A-Z0-9_-]*[a-z])[A-Za-z0-9_-]{20,}",
        0,
        20,
    ),
)
KINDS = tuple(kind for kind, *_ in PATTERNS)
OWNED = KINDS.index("owned")


def _plus(a: Column, b: Column) -> Column:
    return a + b


def _matches(text: Column, order: int) -> Column:
    """Spans (from, kind, to, value hash) of one pattern, leftmost and non-overlapping.

    The pieces between the matches and the matches themselves give every
    match's position in code points.
    """
    _, pattern, group, least = PATTERNS[order]
    none = F.array().cast("array<struct<from:bigint,kind:int,to:bigint,value:binary>>")
    pairs = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("all"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )

    def spans(pairs: Column) -> Column:
        lengths = F.transform(
            pairs, lambda m: (F.length(m["gap"]) + F.coalesce(F.length(m["all"]), F.lit(0))).cast("long")
        )

        def span(m: Column, begin: Column) -> Column:
            start = begin + F.length(m["gap"])
            return F.when(
                F.length(m["value"]) >= least,
                F.struct(
                    start.alias("from"),
                    F.lit(order).alias("kind"),
                    (start + F.length(m["all"])).alias("to"),
                    F.unhex(F.sha2(m["value"], 256)).alias("value"),
                ),
            )

        return F.array_compact(F.zip_with(pairs, earlier(lengths, _plus, F.lit(0).cast("long")), span))

    return F.when(text.rlike(pattern), let(pairs, spans)).otherwise(none)


def _apart(spans: Column) -> Column:
    """Sorted spans without those of the last kind that touch one of another kind."""
    none, end = F.lit(0).cast("long"), F.lit((1 << 63) - 1)
    fixed = lambda s: s["kind"] < OWNED
    before = earlier(F.transform(spans, lambda s: F.when(fixed(s), s["to"]).otherwise(none)), F.greatest, none)
    starts = F.transform(spans, lambda s: F.when(fixed(s), s["from"]).otherwise(end))
    after = F.reverse(earlier(F.reverse(starts), F.least, end))
    around = F.arrays_zip(spans.alias("span"), before.alias("before"), after.alias("after"))
    kept = F.filter(
        around,
        lambda x: fixed(x["span"]) | ((x["before"] <= x["span"]["from"]) & (x["after"] >= x["span"]["to"])),
    )
    return F.transform(kept, lambda x: x["span"])


def candidate_spans(text: Column) -> Column:
    """All candidate spans of a text, by start and then kind. NULL has none.

    A token of the last kind that touches another span is left out.
    """
    text = F.coalesce(text, F.lit(""))
    spans = F.sort_array(F.concat(*[_matches(text, i) for i in range(len(PATTERNS))]))
    mixed = lambda s: F.exists(s, lambda x: x["kind"] == OWNED) & F.exists(s, lambda x: x["kind"] < OWNED)
    return let(spans, lambda s: F.when(mixed(s), _apart(s)).otherwise(s))


def find_secrets(
    documents: DataFrame,
    run: RunFolder,
    text: str = "text",
    repository: str = "source",
    owner: str = "source",
    keep: Sequence[str] | None = None,
    copied_from: int = 3,
) -> DataFrame:
    """Each document as (``document`` struct, ``spans``).

    ``spans`` holds (from, kind, to, copied): code point positions, the end
    exclusive, and whether at least ``copied_from`` owners or repositories hold
    the value. Random-looking tokens with that many owners are left out. A NULL owner or repository counts as one unknown holder.
    Repeated documents are each reported. ``keep`` names the columns to carry.

    Values are reduced to distinct (value, repository, owner) before they are
    counted, and the counts are stored before candidates join them, so Spark
    can split the rows of a value that a large part of the corpus holds.
    """
    carried = documents.columns if keep is None else list(keep)
    scanned = run.store(
        documents.select(
            F.struct(*[F.col(f"`{c}`") for c in carried]).alias("document"),
            F.coalesce(F.col(f"`{repository}`").cast("string"), F.lit("")).alias("repository"),
            F.coalesce(F.col(f"`{owner}`").cast("string"), F.lit("")).alias("owner"),
            candidate_spans(F.col(f"`{text}`")).alias("found"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "scanned",
    )
    candidates = scanned.select("row", "repository", "owner", F.explode("found").alias("span"))
    holders = candidates.select(F.col("span.value").alias("value"), "repository", "owner").distinct()
    frequency = run.store(
        holders.groupBy("value").agg(
            F.count_distinct("owner").alias("owners"),
            F.count_distinct("repository").alias("repositories"),
        ),
        "frequency",
    )
    judged = (
        candidates.select("row", "span", F.col("span.value").alias("value"))
        .join(frequency, "value")
        .where((F.col("span.kind") != OWNED) | (F.col("owners") < copied_from))
        .groupBy("row")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct(
                        "span.from",
                        "span.kind",
                        "span.to",
                        (F.greatest("owners", "repositories") >= copied_from).alias("copied"),
                    )
                )
            ).alias("spans")
        )
    )
    none = F.array().cast("array<struct<from:bigint,kind:int,to:bigint,copied:boolean>>")
    with_any = scanned.where(F.size("found") > 0).join(judged, "row", "left")
    return with_any.select("document", F.coalesce("spans", none).alias("spans")).unionByName(
        scanned.where(F.size("found") == 0).select("document", none.alias("spans"))
    )


def masked(text: Column, spans: Column) -> Column:
    """The text with every span replaced: ``<secret>``, or ``<example-secret>`` for copied values.

    Overlapping spans are replaced once, by the first of them.
    """
    size = 1024

    def cut(pieces: Column, start: Column, end: Column) -> Column:
        """The code points from ``start`` to ``end`` of a text given in pieces of ``size``."""
        first, last = (F.floor(x / size).cast("int") for x in (start, end))
        piece = lambda i: F.coalesce(F.get(pieces, i), F.lit(""))
        one = F.substring(piece(first), (start % size + 1).cast("int"), (end - start).cast("int"))
        more = F.concat(
            F.substring(piece(first), (start % size + 1).cast("int"), F.lit(size)),
            F.array_join(F.slice(pieces, first + 2, F.greatest(last - first - 1, F.lit(0))), ""),
            F.substring(piece(last), F.lit(1), (end % size).cast("int")),
        )
        return F.when(first == last, one).otherwise(more)

    def replaced(pieces: Column) -> Column:
        ends = earlier(F.transform(spans, lambda s: s["to"]), F.greatest, F.lit(0).cast("long"))
        parts = F.zip_with(
            spans,
            ends,
            lambda s, end: F.when(
                s["from"] >= end,
                F.concat(
                    cut(pieces, end, s["from"]),
                    F.when(s["copied"], F.lit("<example-secret>")).otherwise(F.lit("<secret>")),
                ),
            ),
        )
        rest = cut(pieces, F.array_max(F.transform(spans, lambda s: s["to"])), F.length(text).cast("long"))
        return F.concat(F.array_join(parts, ""), rest)

    pieces = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{size}}}"), F.lit(0))
    return F.when(F.size(spans) > 0, let(pieces, replaced)).otherwise(text)
