"""Credentials in texts, with weak candidates kept only where another part is near."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.store import keep

# Kinds in the order in which spans with one start are listed.
ASSIGN, ACCESS, HEX, KEY_ID, SECRET, ENDPOINT = "assign", "access", "hex", "key_id", "secret", "endpoint"
KINDS = (ASSIGN, ACCESS, HEX, KEY_ID, SECRET, ENDPOINT)

_ASSIGNMENT = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
# A match that is too short leaves no other match within its run, so the least length can be part of these two.
_ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
_HEX_RUN = r"[0-9a-f]{16,}"
# Weak on their own: other key identifiers, 40 characters of a secret's alphabet, and service addresses.
_WEAK = {KEY_ID: r"\b(?:AKIA|ASIA|AIDA|AROA)[A-Z0-9]{8,}\b", SECRET: r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/])",
         ENDPOINT: r"https?://[A-Za-z0-9.-]+|\b\d{1,3}(?:\.\d{1,3}){3}\b"}
SCOPE_CHARS = 400


def _marks(text: Column, pattern: str, kind: str, least: int = 0) -> Column:
    """For each match, in order: how many code points lie before it since the last one, and how many it has.

    ``reported`` is whether its first group has at least ``least`` characters.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # Split with the same pattern, the text between matches gives their places in one pass.
    gaps = F.split(text, pattern, -1)
    pairs = F.arrays_zip(F.slice(gaps, 1, F.size(found)).alias("gap"), found.alias("m"))
    marks = F.transform(pairs, lambda p, i: F.struct(
        F.lit(KINDS.index(kind)).alias("rank"), i.alias("at"), F.length(p["gap"]).alias("gap"), F.length(p["m"]).alias("size"),
        (F.length(F.regexp_extract(p["m"], pattern, 1)) >= least if least else F.lit(True)).alias("reported")))
    return F.when(F.size(found) > 0, marks).otherwise(F.array().cast("array<struct<rank:int,at:int,gap:int,size:int,reported:boolean>>"))


def _placed(marks: DataFrame) -> DataFrame:
    """``(doc_id, version, s)``: each reported match as a span, its place being the sum of what lies before it."""
    until = (Window.partitionBy("doc_id", "version", "rank").orderBy("at")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    end = F.sum(F.col("gap") + F.col("size")).over(until).cast("int")
    return (marks.select("doc_id", "version", F.inline("marks")).distinct().withColumn("end", end).filter("reported")
            .select("doc_id", "version", F.struct((F.col("end") - F.col("size")).alias("start"), "rank", "end").alias("s")))


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, spans)``: every credential span ``(start, rank, end)`` of each whole text, in order.

    ``rank`` indexes ``KINDS``.  Assignments, access keys and long hexadecimal
    runs are always reported.  Key identifiers of other shapes, bare secrets
    and service addresses are common in clean text, so one is reported only if
    another part of a credential (identifier, secret, address) begins within
    ``SCOPE_CHARS`` characters of it: any two different parts make a pair.  NULL texts have no spans, and
    rows that repeat an id are told apart by their text.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    marks = F.concat(_marks(F.col("text"), _ASSIGNMENT, ASSIGN, 12), _marks(F.col("text"), _ACCESS_KEY, ACCESS),
                     _marks(F.col("text"), _HEX_RUN, HEX), *(_marks(F.col("text"), pattern, kind) for kind, pattern in _WEAK.items()))
    found = keep(docs.select(F.col(doc_id).alias("doc_id"), content.alias("text"))
                 .select("doc_id", F.xxhash64("text").alias("version"), marks.alias("marks")), "secret-marks")
    parts = keep(_placed(found), "secret-parts")
    reported = (parts.filter(F.col("s.rank") < KINDS.index(KEY_ID)).unionByName(_linked(parts))
                .groupBy("doc_id", "version").agg(F.array_sort(F.collect_list("s")).alias("spans")))
    return (found.alias("f").join(reported.alias("r"), F.col("f.doc_id").eqNullSafe(F.col("r.doc_id"))
                                  & (F.col("f.version") == F.col("r.version")), "left")
            .select("f.doc_id", F.coalesce("r.spans", F.array().cast("array<struct<start:int,rank:int,end:int>>")).alias("spans")))


def _linked(places: DataFrame) -> DataFrame:
    """Weak spans near a part of another kind, by an interval join on cells one scope wide.

    Each cell holds only the first and last place of a part, so the join has
    three rows for each candidate and kind of part, however many parts there are.
    """
    role = (F.when(F.col("s.rank").isin(KINDS.index(ACCESS), KINDS.index(KEY_ID)), "identifier")
            .when(F.col("s.rank") == KINDS.index(ENDPOINT), "address").otherwise("secret"))
    parts = places.select("*", role.alias("role"), F.floor(F.col("s.start") / SCOPE_CHARS).alias("cell"))
    cells = parts.groupBy("doc_id", "version", "cell", "role").agg(F.min("s.start").alias("low"), F.max("s.start").alias("high"))
    candidates = parts.filter(F.col("s.rank") >= KINDS.index(KEY_ID)).withColumn(
        "near", F.explode(F.array(F.col("cell") - 1, F.col("cell"), F.col("cell") + 1)))
    a, b = candidates.alias("a"), cells.alias("b")
    close = (F.col("b.low") <= F.col("a.s.start") + SCOPE_CHARS) & (F.col("b.high") >= F.col("a.s.start") - SCOPE_CHARS)
    return (a.join(b, F.col("a.doc_id").eqNullSafe(F.col("b.doc_id")) & (F.col("a.version") == F.col("b.version"))
                   & (F.col("a.near") == F.col("b.cell")) & (F.col("a.role") != F.col("b.role")) & close)
            .select("a.doc_id", "a.version", "a.s").distinct())


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
