"""Personal data by fixed formats and by bootstrapped context.

Four formats are found first: e-mail addresses, IPv4 addresses, payment cards (Luhn) and
phone numbers in international form. They are the seeds for a second search. The words
before an entity are a lexical pattern; patterns and the identifiers they introduce form a
graph. Seeds lend confidence to their patterns, patterns lend it to the other identifiers
they introduce, and after a few rounds the patterns that mostly introduce personal data
give away identifiers of formats nobody listed, such as customer numbers.

Everything is DataFrame expressions. Positions count characters from 0, ends excluded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.store import Scratch, free_prefix

# Each pattern can only start where a run of its characters starts or where the match
# before ended, and never gives characters back, so the time stays linear on any text.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){15,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = list(PATTERNS)

#: What may be an identifier: at least five characters that have digits, after at most four
#: letters. It may be written in groups with single spaces between them, if each group has
#: digits; a single capital may follow.
CANDIDATE = (r"\b(?:[A-Z]{2}\x20|[A-Za-z]{1,4}+-?)?+[0-9](?:[A-Za-z0-9]|[./-](?=[A-Za-z0-9])|\x20(?=[A-Za-z]{0,2}[0-9])){4,}+"
             r"(?:\x20[A-Z]\b)?+")
CONTEXT = "context"

ROUNDS = 3
#: A pattern must introduce this many different identifiers, with this mean confidence. The
#: last word alone says less than the last two words, so it must hold for more of them.
MIN_INSTANCES, MIN_INSTANCES_OF_A_WORD = 3, 8
MIN_CONFIDENCE, MIN_CONFIDENCE_OF_A_WORD = 0.7, 0.9
#: Such a word must also stand before an identifier this often when it is used at all, which
#: words like "the" never do.
MIN_SPECIFICITY = 0.1

SPAN = "struct<kind: string, start: bigint, end: bigint, value: string>"
SPAN_IN_CONTEXT = "struct<kind: string, start: bigint, end: bigint, value: string, context: string>"

#: The context of a span is looked for in so many characters before it.
CONTEXT_CHARACTERS = 64

#: Appending to an array copies it, so results are gathered in chunks of so many.
CHUNK = 256
#: Counting characters starts at the front of a string, so long texts are cut up in such blocks.
TEXT_BLOCK = 1024


def _with(value: Column, use) -> Column:
    """use(value), with value computed only once."""
    return F.transform(F.array(value), use)[0]


def _scan(items: Column, first: Column, step, output, output_type: str) -> Column:
    """output(state, item) of every item in turn, without NULLs. The state starts as `first` and
    moves on by step(state, item). Takes time in proportion to the items."""
    def add(run: Column, item: Column) -> Column:
        return F.struct(step(run["state"], item).alias("state"), F.array_append(run["out"], output(run["state"], item)).alias("out"))

    def add_chunk(run: Column, chunk: Column) -> Column:
        start = F.struct(run["state"].alias("state"), F.array().cast(f"array<{output_type}>").alias("out"))
        return F.aggregate(chunk, start, add, lambda done: F.struct(
            done["state"].alias("state"), F.array_append(run["out"], done["out"]).alias("out")))

    def scan(items: Column) -> Column:
        chunks = F.transform(F.sequence(F.lit(0), F.floor(F.size(items) / CHUNK).cast("int")),
                             lambda i: F.slice(items, i * CHUNK + 1, CHUNK))
        start = F.struct(first.alias("state"), F.array().cast(f"array<array<{output_type}>>").alias("out"))
        return F.aggregate(chunks, start, add_chunk, lambda done: F.flatten(done["out"]))

    return F.filter(_with(items, scan), lambda x: x.isNotNull())


def _spans(text: str, kind: str, pattern: str, valid) -> Column:
    """Spans of the matches of a pattern that are valid, leftmost first and not overlapping,
    each with the words before it.

    Spark returns what matches and what stands between, but no positions; the lengths of
    both add up to them.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    pairs = _with(matches, lambda found: F.zip_with(
        F.slice(between, 1, F.size(found)), found, lambda a, b: F.struct(a.alias("gap"), b.alias("match"))))

    def end_of(*parts: Column) -> Column:
        return F.right(F.concat(*(F.right(p, F.lit(CONTEXT_CHARACTERS)) for p in parts)), F.lit(CONTEXT_CHARACTERS))

    def step(state: Column, pair: Column) -> Column:
        return F.struct((state["at"] + F.length(pair["gap"]) + F.length(pair["match"])).alias("at"),
                        end_of(state["before"], pair["gap"], pair["match"]).alias("before"))

    def span(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        return F.when(valid(pair["match"]), F.struct(
            F.lit(kind).alias("kind"), start.alias("start"), (start + F.length(pair["match"])).alias("end"),
            pair["match"].alias("value"), _last_words(end_of(state["before"], pair["gap"])).alias("context")))

    first = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("before"))
    return F.when(F.col(text).rlike(pattern), _scan(pairs, first, step, span, SPAN_IN_CONTEXT)).otherwise(
        F.array().cast(f"array<{SPAN_IN_CONTEXT}>"))


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _passes_luhn(match: Column) -> Column:
    digits = _digits(match)

    def add(total: Column, place: Column) -> Column:
        digit = F.substr(digits, -place, F.lit(1)).cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(place % 2 == 0, doubled).otherwise(digit)

    return F.length(digits).between(16, 19) & (
        F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0)


VALID = {
    "email": lambda match: F.lit(True),
    "ip": lambda match: match.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])?(?:\.|$)){4}$"),
    "card": _passes_luhn,
    "phone": lambda match: F.length(_digits(match)).between(8, 15),
}


def _last_words(text: Column) -> Column:
    """The last two words, in lower case; empty if there are none."""
    return F.regexp_extract(F.lower(text), r"((?:\S+\s+)?\S+)\s*$", 1)


def _outside(spans: Column, known: Column) -> Column:
    """The spans, which don't overlap each other, that overlap none of the known ones.

    Both are put in order. On the way forward, a span must start after every known one so far
    has ended; on the way back, it must end before the last known one seen starts.
    """
    def marked(spans: Column, is_known: bool) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(not is_known).alias("new"), s.alias("span")))

    mark = f"struct<start: bigint, new: boolean, span: {SPAN_IN_CONTEXT}>"
    ordered = F.array_sort(F.concat(marked(known, True), marked(spans, False)))
    forward = _scan(
        ordered, F.lit(0).cast("long"), lambda reach, x: F.when(x["new"], reach).otherwise(F.greatest(reach, x["span"]["end"])),
        lambda reach, x: F.when(~x["new"] | (reach <= x["start"]), x), mark)
    back = _scan(
        F.reverse(forward), F.lit(2 ** 62).cast("long"), lambda next_start, x: F.when(x["new"], next_start).otherwise(x["start"]),
        lambda next_start, x: F.when(x["new"] & (x["span"]["end"] <= next_start), x["span"]), SPAN_IN_CONTEXT)
    return F.when((F.size(spans) == 0) | (F.size(known) == 0), spans).otherwise(F.reverse(back))


def find_spans(docs: DataFrame) -> DataFrame:
    """doc_id, base (spans of the fixed formats, by kind and start) and other (candidates
    outside them), each span with the words before it as `context`."""
    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = text.select("doc_id", "text", *(_spans("text", k, PATTERNS[k], VALID[k]).alias(k) for k in KINDS),
                        _spans("text", CONTEXT, CANDIDATE, lambda m: F.length(_digits(m)) >= 4).alias("any"))
    found = found.select("doc_id", F.concat(*KINDS).alias("base"), "any")
    return found.select("doc_id", "base", _outside(F.col("any"), F.col("base")).alias("other"))


def _patterns(context: Column) -> Column:
    """The last two words before a span and the last one alone; none at the start of a text."""
    words = F.filter(F.split(context, r"\s+"), lambda w: w != "")
    return F.filter(F.array_distinct(F.array(F.array_join(words, " "), F.coalesce(F.try_element_at(words, F.lit(-1)), F.lit("")))),
                    lambda p: p != "")


def _is_one_word() -> Column:
    return ~F.col("context").contains(" ")


def specific_patterns(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    """The patterns without single words that mostly stand elsewhere."""
    words = docs.select(F.explode(F.split(F.lower("text"), r"\s+")).alias("context"))
    uses = words.join(patterns.where(_is_one_word()).select("context"), "context", "left_semi").groupBy("context").agg(
        F.count(F.lit(1)).alias("uses"))
    return patterns.join(uses, "context", "left").where(
        ~_is_one_word() | (F.col("instances") >= MIN_SPECIFICITY * F.col("uses")))


def confident_patterns(spans: DataFrame) -> DataFrame:
    """The contexts that mostly introduce personal data, with their confidence.

    An identifier counts once per context, so copies of a document add nothing.
    """
    edges = (spans.select(F.explode(F.concat("base", "other")).alias("s"))
             .select(F.explode(_patterns(F.col("s.context"))).alias("context"), "s.value", "s.kind")
             .groupBy("context", "value").agg(F.max((F.col("kind") != CONTEXT).cast("double")).alias("seed")))
    one_word = _is_one_word()
    scored = edges.withColumn("confidence", F.col("seed"))
    for _ in range(ROUNDS):
        patterns = scored.groupBy("context").agg(
            F.avg("confidence").alias("strength"), F.count(F.lit(1)).alias("instances"))
        patterns = patterns.where(F.col("instances") >= F.when(one_word, MIN_INSTANCES_OF_A_WORD).otherwise(MIN_INSTANCES))
        doubts = (edges.join(patterns, "context").groupBy("value")
                  .agg(F.product(1 - F.least(F.col("strength"), F.lit(0.99))).alias("doubt")))
        scored = edges.join(doubts, "value", "left").select(
            "context", "value", "seed", F.greatest("seed", 1 - F.coalesce("doubt", F.lit(1.0))).alias("confidence"))
    return patterns.where(F.col("strength") >= F.when(one_word, MIN_CONFIDENCE_OF_A_WORD).otherwise(MIN_CONFIDENCE))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, base and discovered, arrays of spans.

    A null text is an empty one and has no spans.
    """
    scratch = Scratch(docs.sparkSession, "personal-data")
    found = scratch.write(find_spans(docs), "spans")
    patterns = scratch.write(confident_patterns(found), "patterns")
    edges = scratch.write(specific_patterns(docs, patterns), "specific-patterns").select("context")
    discovered = (found.select("doc_id", F.explode("other").alias("span"))
                  .select("doc_id", "span", F.explode(_patterns(F.col("span.context"))).alias("context"))
                  .join(edges, "context").groupBy("doc_id").agg(F.sort_array(F.collect_set(
                      F.struct("span.start", "span.end", "span.value"))).alias("discovered")))
    named = F.transform("discovered", lambda s: F.struct(
        F.lit(CONTEXT).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value")))
    plain = F.transform("base", lambda s: s.dropFields("context"))
    return found.join(discovered, "doc_id", "left").select(
        "doc_id", plain.alias("base"), F.coalesce(named, F.array().cast(f"array<{SPAN}>")).alias("discovered"))


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def summarise_personal_data(docs: DataFrame) -> DataFrame:
    """Counts per kind, a digest of the fixed-format spans, and all spans as text."""
    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return find_personal_data(docs).select(
        "doc_id", *map(count, KINDS), F.sha2(_written(F.col("base")), 256).alias("base_sha256"),
        _written(F.concat("base", "discovered")).alias("spans"), F.size("discovered").cast("long").alias("n_context"))


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """docs with every span replaced by its kind, as in [EMAIL], and n_chars counted anew.
    Null and empty texts stay as they are."""
    own = free_prefix(docs.columns, "redaction_")
    found_in, found_spans, redacted_text = f"{own}of", f"{own}spans", f"{own}text"
    spans = find_personal_data(docs).select(
        F.col("doc_id").alias(found_in),
        F.array_sort(F.transform(F.concat("base", "discovered"), lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))).alias(found_spans))

    def redact(blocks: Column) -> Column:
        def cut(begin: Column, end: Column) -> Column:
            block = F.floor(begin / TEXT_BLOCK)
            near = F.slice(blocks, (block + 1).cast("int"), (F.floor(end / TEXT_BLOCK) - block + 1).cast("int"))
            return F.substr(F.array_join(near, ""), (begin % TEXT_BLOCK + 1).cast("int"), (end - begin).cast("int"))

        pieces = _scan(
            F.col(found_spans), F.lit(0).cast("long"), lambda at, s: F.greatest(at, s["end"]),
            lambda at, s: F.when(s["start"] >= at, F.concat(cut(at, s["start"]), F.lit("["), F.upper(s["kind"]), F.lit("]"))), "string")
        last = F.array_max(F.transform(found_spans, lambda s: s["end"]))
        return F.concat(F.array_join(pieces, ""), cut(last, F.greatest(F.length("text").cast("long"), last)))

    redacted = _with(F.regexp_extract_all("text", F.lit(f"(?s).{{1,{TEXT_BLOCK}}}"), F.lit(0)), redact)
    joined = docs.join(spans.where(F.size(found_spans) > 0), docs["doc_id"] == spans[found_in], "left")
    redacted = joined.withColumn(redacted_text, F.when(F.size(found_spans) > 0, redacted))
    columns = {"text": F.coalesce(redacted_text, "text").alias("text")}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.coalesce(F.length(redacted_text), "n_chars").cast(
            docs.schema["n_chars"].dataType).alias("n_chars")
    return redacted.select(*(columns.get(c, F.col(c)) for c in docs.columns))


def documents_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document of a folder of tables."""
    return summarise_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
