"""Finding credentials in texts, and telling private ones from published examples.

Patterns find assignments to secret-like names, access keys and long
hexadecimal strings, all of which are reported. A value alone does not tell
whether it is live: keys from documentation look the same. Who holds it does. The
operator counts, over the whole corpus, in how many documents (repositories) and
sources (owners) each value occurs. A value that several owners hold is a widely
copied example; one that stays with one or two owners is taken for live. The
same counts admit weaker candidates: long strings of mixed letters and digits
are reported only where they are owner-specific.

All work is done by SQL expressions. Values are compared by hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apura.sources.tables import cut_lineage, read_table

# Kind, pattern, group that holds the value, shortest value.
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"(AKIA[A-Z0-9]{16,})"
HEX = r"([0-9a-f]{24,})"
OPAQUE = r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*[0-9])(?=[A-Z0-9_-]*[a-z])(?=[a-z0-9_-]*[A-Z])([A-Za-z0-9_-]{24,})"
KINDS = (("assign", ASSIGN, 6), ("access", ACCESS, 20), ("hex", HEX, 24), ("opaque", OPAQUE, 24))
BASE_KINDS = ("assign", "access", "hex")
SHARED_FROM = 3
SPAN = "struct<start:int,place:int,kind:string,end:int,value:string>"


def spans_of(text: Column, place: int, kind: str, pattern: str, shortest: int) -> Column:
    """All matches of one kind: where they start and end in code points, and the value's text.

    Splitting a text by a pattern gives the pieces between its matches, so the
    running length of pieces and matches gives the positions.
    """
    whole, value, piece = F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(1)), F.regexp_extract_all(text, F.lit(pattern), F.lit(1)), F.split(text, pattern, -1)
    parts = F.filter(F.arrays_zip(whole.alias("whole"), value.alias("value"), piece.alias("piece")), lambda p: p["whole"].isNotNull())

    def add(so_far: Column, part: Column) -> Column:
        start = so_far["end"] + F.length(part["piece"])
        end = start + F.length(part["whole"])
        found = F.struct(start.alias("start"), F.lit(place).alias("place"), F.lit(kind).alias("kind"), end.alias("end"), part["value"].alias("value"))
        return F.struct(end.alias("end"), F.concat(so_far["spans"], F.array(found)).alias("spans"))

    none = F.struct(F.lit(0).alias("end"), F.array().cast(f"array<{SPAN}>").alias("spans"))
    return F.filter(F.aggregate(parts, none, add, lambda a: a["spans"]), lambda s: F.length(s["value"]) >= shortest)


def all_spans(text: Column) -> Column:
    """Spans of every kind by start, then kind; each kind is only looked for in detail where its pattern occurs."""
    none = F.array().cast(f"array<{SPAN}>")
    found = [F.when(text.rlike(p), spans_of(text, i, k, p, n)).otherwise(none) for i, (k, p, n) in enumerate(KINDS)]
    return F.array_sort(F.concat(*found))


def suspicious(text: Column) -> Column:
    """Whether any pattern occurs in the text."""
    return F.coalesce(text.rlike("|".join(p for _, p, _ in KINDS)), F.lit(False))


def ownership(spans: DataFrame) -> DataFrame:
    """Number of distinct owners and repositories of each value, from rows of value_hash, owner and repository.

    Counted in steps, each summed before it is shuffled, so that a value found
    everywhere is spread over its owners first.
    """
    places = spans.groupBy("value_hash", "owner", "repository").agg(F.lit(1).alias("n"))
    owners = places.groupBy("value_hash", "owner").agg(F.count(F.lit(1)).alias("repositories"))
    return owners.groupBy("value_hash").agg(F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories"))


def find_secrets(docs: DataFrame, repository: str = "doc_id", owner: str = "source", shared_from: int = SHARED_FROM) -> DataFrame:
    """``docs`` as one column ``row``, and ``spans``: the secrets of each document, ordered by start.

    A span has start and end (code points, end exclusive), kind, owners and
    repositories (how many hold its value), and shared (held by ``shared_from``
    owners or more). Missing and empty texts have no spans; a missing owner
    or repository counts as one of its own. Repeated rows give the same spans.
    """
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs["text"].alias("text"), docs[repository].alias("repository"), docs[owner].alias("owner"))
    result = "array<struct<start:int,place:int,kind:string,end:int,owners:bigint,repositories:bigint,shared:boolean>>"
    clean = rows.where(~suspicious(F.col("text"))).select("row", F.array().cast(result).alias("spans"))
    # Few documents hold candidates; those are kept with a number each while values are counted.
    found = rows.where(suspicious(F.col("text"))).select("row", "repository", "owner", all_spans(F.col("text")).alias("spans"))
    found = cut_lineage(found.withColumn("number", F.monotonically_increasing_id()), "secrets")
    each = found.select("number", "repository", "owner", F.explode("spans").alias("span")).withColumn("value_hash", F.sha2("span.value", 256))
    judged = each.join(ownership(each), "value_hash").withColumn("shared", F.col("owners") >= shared_from)
    judged = judged.where(F.col("span.kind").isin(*BASE_KINDS) | ~F.col("shared"))
    fields = [F.col(f"span.{c}").alias(c) for c in ("start", "place", "kind", "end")] + [F.col(c) for c in ("owners", "repositories", "shared")]
    # The spans of one document meet in one row, as its text does.
    spans = judged.groupBy("number").agg(F.array_sort(F.collect_list(F.struct(*fields))).alias("judged"))
    marked = found.join(spans, "number", "left").select("row", F.coalesce("judged", F.array().cast(result)).alias("spans"))
    return clean.unionByName(marked)


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(values: Column, value: object) -> Column:
    return F.size(F.filter(values, lambda v: v == F.lit(value))).cast("long")


def report_secrets(docs: DataFrame) -> DataFrame:
    """Per document: its spans, their number by kind, a digest of the pattern spans, and how many are live or shared.

    Missing and empty texts have no spans; an empty table gives an empty result.
    """
    found = find_secrets(docs.select("doc_id", "source", "text"))
    kinds, shared = F.transform("spans", lambda s: s["kind"]), F.transform("spans", lambda s: s["shared"])
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "row.doc_id",
        *[count_of(kinds, k).alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        count_of(shared, False).alias("n_live"),
        count_of(shared, True).alias("n_shared"),
    )


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by a mark that tells live credentials from shared examples.

    Overlapping spans are masked as one, by the mark of the first.
    """

    def add(so_far: Column, span: Column) -> Column:
        mark = F.when(span["shared"], F.lit("[example credential]")).otherwise(F.lit("[credential]"))
        start = F.greatest(span["start"], so_far["end"])
        fresh = span["start"] >= so_far["end"]
        kept = F.concat(so_far["text"], F.when(fresh, F.concat(F.substring(text, so_far["end"] + 1, start - so_far["end"]), mark)).otherwise(F.lit("")))
        return F.struct(F.greatest(span["end"], so_far["end"]).alias("end"), kept.alias("text"))

    begin = F.struct(F.lit(0).alias("end"), F.lit("").alias("text"))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(spans, begin, add, lambda a: F.concat(a["text"], F.substring(text, a["end"] + 1, F.length(text)))))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every credential in its texts masked; all other columns and all rows stay."""
    found = find_secrets(docs)
    return found.select(*[masked(F.col("row.text"), F.col("spans")).alias(c) if c == "text" else F.col(f"row.`{c}`").alias(c) for c in docs.columns])


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in ``<folder>/documents.parquet``."""
    return report_secrets(read_table(spark, folder, "documents"))
