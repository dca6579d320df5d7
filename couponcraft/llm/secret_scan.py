"""Secret scanning over an incremental ledger of text versions.

Every version of a text is a blob named by its content. A ledger remembers
which blob was scanned under which version of each rule, so a run only scans
pairs it has not seen, and findings are joined back to every path that holds
the blob, however often it was copied.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from couponcraft.llm.text import let
from couponcraft.runtime import cut_lineage

# kind: (version of the rule, pattern, group that holds the secret, its least length).
# Kinds are listed in the order in which findings that start together are named.
RULES = {
    "assign": (
        1,
        "(?i:password|passwd|secret|token|api_?key)[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
        1,
        6,
    ),
    "access": (1, "AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (1, "[0-9a-f]{24,}", 0, 24),
    "private_key": (1, "-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----", 0, 1),
    "service_token": (1, "\\b(?:gh[opsu]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10,}|eyJ[\\w-]{10,}\\.eyJ[\\w-]{10,})", 0, 1),
}

SPANS = "array<struct<start:int,end:int>>"
FINDINGS = "array<struct<start:int,rank:int,end:int,kind:string>>"


def match_spans(text: Column, pattern: str, group: int, least: int) -> Column:
    """Leftmost non-overlapping matches as (start, end) in code points, end exclusive.

    The pieces between the matches and the matches themselves alternate, so
    their lengths add up to every position.
    """

    def spans(found: Column) -> Column:
        gaps = F.transform(F.split(text, pattern, -1), lambda piece: F.length(piece))
        sizes = F.transform(found, lambda match: F.length(match))
        secret = sizes if group == 0 else F.transform(
            F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), lambda part: F.length(part)
        )
        start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

        def step(state: Column, m: Column) -> Column:
            begin = state["at"] + m["gap"]
            span = F.struct(begin.alias("start"), (begin + m["size"]).alias("end"))
            added = F.when(m["secret"] >= least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
            return F.struct((begin + m["size"]).alias("at"), added.alias("spans"))

        matches = F.arrays_zip(gaps.alias("gap"), sizes.alias("size"), secret.alias("secret"))
        return F.aggregate(F.slice(matches, 1, F.size(found)), start, step, lambda state: state["spans"])

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return let(found, lambda f: F.when(F.size(f) == 0, F.array().cast(SPANS)).otherwise(spans(f)))


def scan_versions(
    versions: DataFrame, ledger: DataFrame | None = None, rules: dict[str, tuple] = RULES
) -> tuple[DataFrame, DataFrame]:
    """Scan text versions and return (findings by path, new ledger rows).

    ``versions`` has ``path`` (any type) and ``text``; other columns are
    ignored. ``ledger`` holds earlier rows (``blob``, ``kind``, ``version``,
    ``spans``) of this function; append the new rows to it after each run.
    A blob is scanned for a kind only if the ledger lacks that blob under the
    rule's current version.

    Findings have one row per input row: ``path``, ``blob`` and ``findings``, an
    array of (start, rank of the rule, end, kind) sorted by start, then rank. A
    null text counts as empty and has none. Repeated rows each get their
    findings.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    addressed = versions.select("path", F.sha2(text, 256).alias("blob"))
    unseen = versions.select(F.sha2(text, 256).alias("blob"), text.alias("text"))
    order = F.create_map(*[F.lit(x) for i, kind in enumerate(rules) for x in (kind, i)])
    current = reduce(
        lambda a, b: a | b, [(F.col("kind") == kind) & (F.col("version") == rule[0]) for kind, rule in rules.items()]
    )
    if ledger is None:
        unseen = unseen.withColumn("done", F.array().cast("array<string>"))
    else:
        known = ledger.where(current).dropDuplicates(["blob", "kind"])
        done = known.groupBy("blob").agg(F.collect_set("kind").alias("done"))
        unseen = unseen.join(done, "blob", "left").withColumn("done", F.coalesce("done", F.array().cast("array<string>")))
        unseen = unseen.where(F.size("done") < len(rules))

    def scanned(kind: str, version: int, pattern: str, group: int, least: int) -> Column:
        spans = F.when(~F.array_contains("done", kind), match_spans(F.col("text"), pattern, group, least))
        return F.struct(F.lit(kind).alias("kind"), F.lit(version).alias("version"), spans.alias("spans"))

    scans = F.array(*[scanned(kind, *rule) for kind, rule in rules.items()])
    fresh = cut_lineage(
        unseen.dropDuplicates(["blob"]).select(
            "blob", F.filter(scans, lambda scan: scan["spans"].isNotNull()).alias("scans")
        )
    )
    new_rows = fresh.select("blob", F.inline("scans"))
    found = fresh.select("blob", F.filter("scans", lambda scan: F.size(scan["spans"]) > 0).alias("scans"))
    if ledger is not None:
        old = known.where(F.size("spans") > 0).select("blob", F.array(F.struct("kind", "version", "spans")).alias("scans"))
        found = found.unionByName(old).groupBy("blob").agg(F.flatten(F.collect_list("scans")).alias("scans"))
    findings = F.flatten(
        F.transform(
            "scans",
            lambda scan: F.transform(
                scan["spans"],
                lambda span: F.struct(
                    span["start"].alias("start"), order[scan["kind"]].alias("rank"), span["end"].alias("end"), scan["kind"].alias("kind")
                ),
            ),
        )
    )
    found = found.where(F.size("scans") > 0).select("blob", F.sort_array(findings).alias("findings"))
    by_path = addressed.join(found, "blob", "left").select(
        "path", "blob", F.coalesce("findings", F.array().cast(FINDINGS)).alias("findings")
    )
    return by_path, new_rows
