"""Conversations from loose messages, by the passages that replies quote.

Mail and forum replies carry what they answer as lines that begin with ``>``,
one mark for each level. The text at one level, up to the next change of level, is a
passage. Passages are normalised and hashed, alone and together with the deeper
quotes beside them. A reply is linked to the message that wrote its quoted passage
under the same deeper quotes, as far as these agree, and of several such to the
latest before the reply. So a greeting in many conversations doesn't join them.
Links lead to conversations, which are listed in order of writing and without
quotes, so that no text occurs twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apura.llm.components import components
from apura.sources.tables import cut_lineage

MARKS = r"^(\x20*>)+"
PASSAGE = "struct<level:int,text:string>"
KEYED = "struct<level:int,size:int,turned:boolean,keys:array<binary>>"


def passages(text: Column) -> Column:
    """Runs of neighbouring lines at one quote level: level (0 is the writer's own text) and text without marks."""
    lines = F.split(F.coalesce(text, F.lit("")), r"\r\n|\r|\n")
    marks = lambda line: F.regexp_extract(line, MARKS, 0)
    levelled = F.transform(lines, lambda x: F.struct(F.length(F.regexp_replace(marks(x), " ", "")).alias("level"), F.regexp_replace(x, MARKS + r"\x20?", "").alias("text")))

    def add(so_far: Column, line: Column) -> Column:
        last = F.element_at(so_far, -1)
        longer = F.struct(line["level"].alias("level"), F.concat(last["text"], F.lit("\n"), line["text"]).alias("text"))
        same = (F.size(so_far) > 0) & (F.try_element_at(so_far, F.lit(-1))["level"] == line["level"])
        return F.when(same, F.concat(F.slice(so_far, 1, F.greatest(F.size(so_far) - 1, F.lit(0))), F.array(longer))).otherwise(F.concat(so_far, F.array(line)))

    return F.aggregate(levelled, F.array().cast(f"array<{PASSAGE}>"), add)


def passage_key(text: Column) -> Column:
    """A hash of a passage that case, white space and outer punctuation don't change; null if nothing is left."""
    plain = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")
    return F.when(F.trim(plain) != "", digest(F.trim(plain)))


def digest(value: Column) -> Column:
    return F.substring(F.unhex(F.sha2(value, 256)), 1, 16)


def passage_keys(passages: Column, turned: bool) -> Column:
    """Each passage's level, size and keys: of itself, then with one, two and more of the deeper quotes right before it (after it if ``turned``).

    A quote has as many marks as its level, so a text has fewer keys than bytes.
    """
    plain = F.transform(passages, lambda p: F.struct(p["level"].alias("level"), F.length(p["text"]).alias("size"), F.lit(turned).alias("turned"), F.array(passage_key(p["text"])).alias("keys")))
    plain = F.filter(plain, lambda p: p["keys"][0].isNotNull())

    def add(so_far: Column, passage: Column) -> Column:
        last, own = F.try_element_at(so_far, F.lit(-1)), passage["keys"][0]
        deeper = F.when(last["level"] > passage["level"], last["keys"]).otherwise(F.array().cast("array<binary>"))
        keys = F.concat(passage["keys"], F.transform(deeper, lambda k: digest(F.concat(own, k))))
        return F.concat(so_far, F.array(F.struct(passage["level"].alias("level"), passage["size"].alias("size"), passage["turned"].alias("turned"), keys.alias("keys"))))

    return F.aggregate(F.reverse(plain) if turned else plain, F.array().cast(f"array<{KEYED}>"), add)


def latest_writers(posts: DataFrame) -> DataFrame:
    """For each quoted key the latest message before that wrote it: message_id, level, size, depth and answers.

    ``posts`` has key, sent, message_id, level (0 where the key was written), size and
    depth. They are sorted over all partitions, so a key that most messages share
    is spread over several tasks; each partition's last writers are handed on.
    """
    kind = posts.schema["message_id"].dataType.simpleString()
    order = ["key", "sent", F.col("level") == 0, "message_id"]
    ordered = posts.repartitionByRange(*order).sortWithinPartitions(*order).select("key", "message_id", "level", "size", "depth")
    names = ["part", "message_id", "answers", "level", "size", "depth", "opening", "closing", "writers"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, opening, key, writers, ids = TaskContext.get().partitionId(), None, None, [], pa.int64()
        schema = lambda: pa.schema(list(zip(names, (pa.int32(), ids, ids, *[pa.int32()] * 3, pa.binary(), pa.binary(), pa.list_(ids)), strict=True)))
        for batch in batches:
            ids, found = batch.column("message_id").type, []
            for now, message, level, size, depth in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if now != key:
                    opening, key, writers = opening or now, now, []
                if level == 0:
                    # Two, as rows of one id don't answer each other.
                    writers = [message, *(w for w in writers if w != message)][:2]
                    continue
                answers = next((w for w in writers if w != message), None)
                if answers is not None or key == opening:
                    found.append((part, message, answers, level, size, depth, None, None, None))
            yield pa.RecordBatch.from_pylist([dict(zip(names, f, strict=True)) for f in found], schema())
        if key is not None:
            yield pa.RecordBatch.from_pylist([dict(zip(names, (part, *[None] * 5, opening, key, writers), strict=True))], schema())

    found = cut_lineage(ordered.mapInArrow(run, f"part int, message_id {kind}, answers {kind}, level int, size int, depth int, opening binary, closing binary, writers array<{kind}>"), "writers")
    key, writers, handed = None, [], []
    for end in found.where("closing is not null").select("part", "opening", "closing", "writers").orderBy("part").collect():
        handed.append((end["part"], writers if end["opening"] == key else []))
        before = writers if end["closing"] == key else []
        key, writers = end["closing"], [*end["writers"], *(w for w in before if w not in end["writers"])][:2]
    earlier = posts.sparkSession.createDataFrame(handed, f"part int, earlier array<{kind}>")
    asked = found.where("closing is null").join(F.broadcast(earlier), "part")
    other = F.try_element_at(F.filter("earlier", lambda w: w != F.col("message_id")), F.lit(1))
    return asked.select("message_id", "level", "size", "depth", F.coalesce("answers", other).alias("answers")).where("answers is not null")


def link_replies(messages: DataFrame) -> DataFrame:
    """Per message: its conversation (the smallest id in it), place there, the message it answers, role and text without quotes.

    ``messages`` has message_id, sent (any order of writing), role and text. A
    reply answers a message before it that wrote the longest passage it quotes at
    the lowest level found: the one whose own quotes agree furthest with the
    reply's deeper ones, and of these the latest. Messages that quote nothing known begin
    conversations. Missing texts are empty ones; rows without an id are left out,
    and of repeated ids each row is listed. An empty table gives an empty result.
    """
    known = messages.where("message_id is not null").select("message_id", "sent", "role", passages(F.col("text")).alias("passages"))
    own = F.array_join(F.transform(F.filter("passages", lambda p: p["level"] == 0), lambda p: p["text"]), "\n")
    own = F.regexp_replace(F.regexp_replace(own, r"\n{2,}", "\n"), r"^\s+|\s+$", "")
    keyed = F.concat(passage_keys(F.col("passages"), False), passage_keys(F.col("passages"), True))
    known = cut_lineage(known.select("message_id", "sent", "role", own.alias("own"), keyed.alias("keyed")), "messages")
    each = known.select("message_id", "sent", F.explode("keyed").alias("p")).select("message_id", "sent", "p.level", "p.size", "p.turned", F.posexplode("p.keys").alias("depth", "key"))
    # A passage alone has the same key in both directions.
    quoted = latest_writers(each.where("depth > 0 or not turned").drop("turned"))
    answers = quoted.groupBy("message_id").agg(F.min(F.struct("level", -F.col("size"), -F.col("depth"), "answers")).alias("best")).select("message_id", "best.answers")
    answers = cut_lineage(answers, "answers")
    groups = components(answers.select(F.col("message_id").alias("a"), F.col("answers").alias("b")))
    placed = known.join(answers, "message_id", "left").join(groups, known["message_id"] == groups["node"], "left").withColumn("conversation", F.coalesce("root", "message_id"))
    order = Window.partitionBy("conversation").orderBy("sent", "message_id")
    return placed.select("conversation", F.row_number().over(order).alias("place"), "message_id", "answers", "role", F.col("own").alias("text"))
