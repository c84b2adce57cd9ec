"""Find secrets in every version of every file, scanning each distinct content once per rule version.

A ledger keeps one row per scanned blob: the hash of its content, the rule versions it was scanned with and
what they found. A run hashes the versions it is given, leaves out what the ledger has already seen, scans
the rest and joins the findings back to all paths that hold the content.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestage.llm.text import let, stored, whole_text

FINDINGS = "array<struct<kind:string,rank:int,start:int,end:int>>"


@dataclass(frozen=True)
class SecretRule:
    """Leftmost non-overlapping matches of ``pattern`` whose ``group`` has at least ``least`` characters.

    Raise ``version`` whenever the rule changes: blobs scanned with an older version are then scanned again.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", least=20),
    # The length is part of this pattern because short runs of these letters fill ordinary prose.
    SecretRule("hex", r"[0-9a-f]{24,}", least=24),
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("git_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
)


def _matches(text: Column, rule: SecretRule, rank: int) -> Column:
    """The rule's findings: their positions follow from the lengths of the matches and of the text between them."""
    pattern = F.lit(rule.pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    steps = F.arrays_zip(
        F.slice(F.split(text, rule.pattern, -1), F.lit(1), F.size(found)).alias("gap"),
        found.alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"),
    )

    def add(state: Column, m: Column) -> Column:
        start = state["at"] + F.length(m["gap"])
        end = start + F.length(m["match"])
        one = F.array(F.struct(F.lit(rule.kind).alias("kind"), F.lit(rank).alias("rank"), start.alias("start"), end.alias("end")))
        kept = F.when(F.length(m["value"]) >= rule.least, F.concat(state["found"], one.cast(FINDINGS)))
        return F.struct(end.alias("at"), kept.otherwise(state["found"]).alias("found"))

    none = F.array().cast(FINDINGS)
    start = F.struct(F.lit(0).alias("at"), none.alias("found"))
    return F.when(text.rlike(rule.pattern), F.aggregate(steps, start, add)["found"]).otherwise(none)


def blob_id(text: Column | str) -> Column:
    """The content address of a text; null counts as empty."""
    return F.sha2(F.encode(whole_text(text), "UTF-8"), 256)


def scan_unseen(versions: DataFrame, ledger: DataFrame | None = None, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """New ledger rows (``blob``, ``scanned``, ``findings``) for the blob and rule-version pairs not in ``ledger``.

    ``versions`` has a column ``text``: one row per version of a file. A content that many rows share is
    scanned once. Blobs that every rule has seen give no row.
    """
    blobs = versions.select(blob_id("text").alias("blob"), whole_text("text").alias("text")).dropDuplicates(["blob"])
    keys = F.array(*[F.lit(r.key) for r in rules])
    if ledger is None:
        todo = blobs.withColumn("todo", keys)
    else:
        seen = ledger.groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("scanned"))).alias("seen"))
        left = F.array_except(keys, F.coalesce("seen", F.array().cast("array<string>")))
        todo = blobs.join(seen, "blob", "left").withColumn("todo", left).where(F.size("todo") > 0)
    found = [
        F.when(F.array_contains("todo", r.key), _matches(F.col("text"), r, k)).otherwise(F.array().cast(FINDINGS))
        for k, r in enumerate(rules)
    ]
    return todo.select("blob", F.col("todo").alias("scanned"), F.concat(*found).alias("findings"))


def read_ledger(spark: SparkSession, folder: str) -> DataFrame | None:
    """The ledger in ``folder``, or None if the folder does not exist yet."""
    try:
        return spark.read.parquet(folder)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def update_ledger(versions: DataFrame, folder: str, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """Scan what the ledger in ``folder`` has not seen, append it there, and return the whole ledger."""
    spark = versions.sparkSession
    scan_unseen(versions, read_ledger(spark, folder), rules).write.mode("append").parquet(folder)
    return spark.read.parquet(folder)


def current_findings(ledger: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """``blob`` and its ``findings`` by position, from each rule's current version; only blobs that have some."""
    keys = F.array(*[F.lit(r.key) for r in rules])
    current = F.arrays_overlap("scanned", keys)
    one = ledger.where((F.size("findings") > 0) & current).select(
        "blob",
        F.explode("findings").alias("f"),
        "scanned",
    )
    versions = F.create_map(*[x for r in rules for x in (F.lit(r.kind), F.lit(r.key))])
    one = one.where(F.array_contains("scanned", F.element_at(versions, F.col("f.kind"))))
    by_place = F.struct("f.start", "f.rank", "f.end", "f.kind")
    return one.groupBy("blob").agg(F.sort_array(F.collect_set(by_place)).alias("findings"))


def findings_by_row(versions: DataFrame, ledger: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """``versions`` with the array column ``findings`` (kind, start, end in code points; end exclusive).

    Every row gets the findings of its content: null and empty texts have none, and equal texts the same. Other
    columns stay as they are; a column named ``findings`` is replaced. A content shared by most rows
    only moves its small findings: they are stored first, so that the join knows their size and can split that content's rows.
    """
    found = stored(current_findings(ledger, rules).select(F.col("blob").alias("_blob"), F.col("findings").alias("_found")), "findings")
    rows = versions.drop("findings").withColumn("_id", blob_id("text"))
    joined = rows.join(found, F.col("_id") == F.col("_blob"), "left")
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    return joined.withColumn("findings", F.coalesce("_found", none)).drop("_id", "_blob", "_found")


def redacted(docs: DataFrame, ledger: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; overlapping ones become one mark.

    Columns are unchanged, but ``n_chars``, where present, follows the new text. Texts without secrets stay as they are.
    """
    rows = findings_by_row(docs, ledger)

    def step(s: Column, f: Column) -> Column:
        gap = F.concat(s["out"], F.substring(F.col("text"), s["at"] + 1, f["start"] - s["at"]), F.lit(mark))
        return F.struct(
            F.greatest(s["at"], f["end"]).alias("at"), F.when(f["start"] >= s["at"], gap).otherwise(s["out"]).alias("out")
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    clean = let(
        F.aggregate("findings", start, step),
        lambda s: F.concat(s["out"], F.substring(F.col("text"), s["at"] + 1, F.length("text"))),
    )
    changed = F.size("findings") > 0
    new = rows.withColumn("text", F.when(changed, clean).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        new = new.withColumn("n_chars", F.when(changed, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return new.select(*[F.col(f"`{c}`") for c in docs.columns])
