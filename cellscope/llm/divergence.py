"""Quality rules by distribution divergence, in DataFrame functions only.

Each document's character classes and common words are counted and compared
with language references by the Jensen-Shannon distance. A reference sums the
counts of all documents that pass the base rules and hold enough common words of
its language, so that junk never shapes one, however it is labelled. A document
is compared with every reference and judged by the nearest; short ones, whose
histograms say little, pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from cellscope.llm.storage import Workspace

# Frequent function words of each language, the bins of the common-word histogram.
COMMON_WORDS = {
    "en": ("the", "of", "and", "to", "a", "in", "is", "that", "for", "it", "with", "as", "was", "on", "are", "by"),
    "de": ("der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf", "ist", "im", "dem", "nicht"),
    "fr": ("de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "dans", "qui", "par", "pour", "au"),
    "es": ("de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un", "por", "con", "no", "una"),
}
CHARACTER_CLASSES = {"upper": r"\p{Lu}", "digit": r"\p{Nd}", "mark": r"[.,;:!?'\"()-]", "symbol": r"[#*$%&|<>]"}

SPACE = r"\x20\x09-\x0D"
# Documents with fewer words are not judged by their histograms.
LEAST_WORDS = 50
# Largest accepted Jensen-Shannon distances (0 to 1) of the two histograms. Prose lies
# within 0.25 of its language's common words, a text without any of them at 0.35 or more.
MOST_CHARACTER_DISTANCE, MOST_WORD_DISTANCE = 0.2, 0.25
# Share of a text's words that are common words of one language, from which on it counts for that reference.
LEAST_COMMON = 0.1
# Bits that hold a word's place beside its hash; a text has fewer words than 2 ** PLACE_BITS.
PLACE_BITS = 28


def repeated_words(words: str) -> Column:
    """Number of words lying in three-word windows that occur at least twice in the array ``words``.

    Window hashes are sorted with their places in their low bits; neighbours
    with equal full hashes are repeats, and each covers the words up to the
    next repeat, three at most.
    """
    mask = (1 << PLACE_BITS) - 1
    same = lambda one, two: f"(({one} | {mask}L) = ({two} | {mask}L) AND h[int({one} & {mask}L)] = h[int({two} & {mask}L)])"
    return F.expr(f"""
        CASE WHEN size({words}) < 4 THEN 0L ELSE
          aggregate(transform(array(transform({words}, (w, i) -> xxhash64(w, get({words}, i + 1), get({words}, i + 2)))),
            all -> transform(array(slice(all, 1, size(all) - 2)),
              h -> transform(array(array_sort(transform(h, (x, i) -> (x & ~{mask}L) | i))),
                s -> transform(array(sort_array(transform(filter(s, (x, i) ->
                         (i > 0 AND {same("x", "s[i - 1]")}) OR (i + 1 < size(s) AND {same("x", "s[i + 1]")})),
                       x -> x & {mask}L))),
                  r -> aggregate(transform(r, (x, i) -> coalesce(least(3L, get(r, i + 1) - x), 3L)), 0L, (a, x) -> a + x)
                )[0])[0])[0]), 0L, (a, x) -> a + x) END""")


def document_counts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The counts of every document that the rules use; NULL texts count as empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.filter(F.split(text, f"[{SPACE}]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    listed = {lang: F.size(F.filter("words", lambda w: F.lower(w).isin(*common))) for lang, common in COMMON_WORDS.items()}
    return (docs.select(F.col(id_col).alias("id"), text.alias("text"), words.alias("words"), lines.alias("lines"))
            .select("id", F.size("words").cast("long").alias("n_words"),
                    F.aggregate("words", F.lit(0), lambda n, w: n + F.length(w)).cast("long").alias("word_chars"),
                    *[F.regexp_count("text", F.lit(p)).cast("long").alias(c) for c, p in CHARACTER_CLASSES.items()],
                    (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                    repeated_words("words").alias("n_repeat_words"),
                    *[n.cast("long").alias(f"common_{lang}") for lang, n in listed.items()]))


def _shares(counts: list[Column]) -> Column:
    total = F.greatest(sum(counts[1:], counts[0]), F.lit(1))
    return F.array(*[c / total for c in counts])


def jensen_shannon(one: Column, two: Column) -> Column:
    """Jensen-Shannon distance of two arrays of shares: 0 for equal ones, 1 for ones without overlap."""
    half = F.zip_with(one, two, lambda p, q: F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)
                      + F.when(q > 0, q * F.log2(2 * q / (p + q))).otherwise(0.0))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(half, F.lit(0.0), lambda a, x: a + x) / 2))


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts and verdict of every document.

    ``base_failed`` marks texts under 50 words or with over half their words in
    repeated three-word windows; ``kept`` is False for them and for texts far
    from every language reference. Without any reference, the base rules decide.
    Only languages in COMMON_WORDS have references. NULL texts count as empty and
    fail. Repeated rows are judged and counted each; an empty table gives none.
    """
    work = Workspace(docs.sparkSession, "quality-rules")
    counts = work.save(document_counts(docs, id_col, text_col)
                       .withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))))
    classes = [F.col(c) for c in CHARACTER_CLASSES]
    letters = F.greatest(F.lit(0), F.col("word_chars") - sum(classes[1:], classes[0]))
    listed = [F.col(f"common_{lang}") for lang in COMMON_WORDS]
    other = F.greatest(F.lit(0), F.col("n_words") - F.greatest(*listed))
    characters, words = [*classes, letters], [*listed, other]
    most = F.greatest(*listed)
    language = F.array_position(F.array(*listed), most).alias("language")
    summed = counts.where(~F.col("base_failed") & (most >= LEAST_COMMON * F.col("n_words"))).groupBy(language).agg(
        *[F.sum(c).alias(f"c{i}") for i, c in enumerate(characters)], *[F.sum(c).alias(f"w{i}") for i, c in enumerate(words)])
    references = summed.agg(F.collect_list(F.struct(
        _shares([F.col(f"c{i}") for i in range(len(characters))]).alias("characters"),
        _shares([F.col(f"w{i}") for i in range(len(words))]).alias("words"))).alias("references"))
    nearest = F.array_min(F.transform("references", lambda r: F.greatest(
        jensen_shannon(F.col("characters"), r["characters"]) / MOST_CHARACTER_DISTANCE,
        jensen_shannon(F.col("common"), r["words"]) / MOST_WORD_DISTANCE)))
    judged = (counts.withColumn("characters", _shares(characters)).withColumn("common", _shares(words))
              .crossJoin(F.broadcast(references)).withColumn("divergence", nearest))
    far = (F.col("n_words") >= LEAST_WORDS) & (F.coalesce("divergence", F.lit(0.0)) > 1)
    return judged.select(F.col("id").alias(id_col), "n_words", "word_chars", F.col("symbol").alias("n_symbols"), "n_dup_lines",
                         "n_repeat_words", "base_failed", (~F.col("base_failed") & ~far).alias("kept"), "divergence")
