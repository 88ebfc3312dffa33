"""Find benchmark items inside documents.

An item is in a document if the document holds at least 0.8 of the item's
five-word shingles. A shorter item is one shingle as a whole. Items are partitioned by size. The MinHash sketch of an
item is its ``k`` smallest shingle hashes, where ``k`` is one more than the
shingles that a document may lack in the largest item of that partition: any
document that holds the item holds a member of the sketch. So a single pass over
the documents' shingles finds all candidates, however long the documents are,
and only these are compared shingle by shingle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeroframe.llm.storage import saved

SHINGLE = 5
CONTAINMENT = 0.8
# Ordinary documents hold a shorter item, such as "yes" or a name, by chance.
LEAK_WORDS = 8
# Scripts written without spaces between words. The range before them spares other letters the slow search for their script.
UNSPACED = r"[\x{E00}-\x{10FFFF}&&[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]]"


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits; in scripts without spaces, each character."""
    apart = F.regexp_replace(F.lower(text), UNSPACED, " $0 ")
    return F.split(F.trim(F.regexp_replace(apart, r"[^\p{L}\p{N}]+", " ")), " ")


def _shingles(column: str, size: int, of: object) -> Column:
    last = F.size(column) - (size - 1)
    return F.when(last >= 1, F.transform(F.sequence(F.lit(1), last), lambda i: of(F.slice(column, i, size)))).otherwise(F.array())


def shingle_hashes(column: str, size: int = SHINGLE) -> Column:
    return _shingles(column, size, F.xxhash64)


def shingle_texts(column: str, size: int = SHINGLE) -> Column:
    return _shingles(column, size, lambda x: F.array_join(x, " "))


def _of_lengths(shingles: Callable[[str, int], Column], lengths: list[int], size: int) -> Column:
    """The shingles of ``words`` of all these lengths; short ones repeat often, so each counts once."""
    return F.concat(*[shingles("words", n) if n == size else F.array_distinct(shingles("words", n)) for n in lengths])


def find_leaks(docs: DataFrame, benchmark: DataFrame, containment: float = CONTAINMENT, size: int = SHINGLE) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds: ``doc_id``, ``item_id`` and the ``containment`` found.

    Case, punctuation and white space make no difference. An item with fewer
    than ``size`` words is in every document that has these words in a row.
    Null texts and items without a word match nothing; rows without ``doc_id`` or ``item_id`` take
    no part; of rows with the same id any that matches counts, with the largest
    containment. Other columns are ignored.
    """
    named = benchmark.where(F.col("item_id").isNotNull() & F.col("text").isNotNull()).select("item_id", words(F.col("text")).alias("words")).distinct()
    length = F.least(F.size("words"), F.lit(size))
    item = F.when(length < size, F.array(F.array_join("words", " "))).otherwise(F.array_distinct(shingle_texts("words", size)))
    items = saved(named.where(F.col("words")[0] != "").select("item_id", length.alias("length"), item.alias("item")), "benchmark-shingles")
    # Documents are cut into shingles of the lengths that items have: ``size``, and shorter ones only if there are such items.
    lengths = sorted({size} | {r.length for r in items.select("length").distinct().collect()})
    largest = F.pow(F.lit(2), F.ceil(F.log2(F.size("item"))))
    hashes = F.array_sort(F.transform("item", lambda s: F.xxhash64(F.split(s, " "))))
    sketch = F.slice(hashes, F.lit(1), (F.floor((1 - containment) * largest + 1e-9) + 1).cast("int"))
    sketches = saved(items.select("item_id", F.explode(sketch).alias("hash")).distinct(), "benchmark-sketches")

    texts = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
    hashed = texts.select("doc_id", words(F.col("text")).alias("words")).select("doc_id", F.explode(_of_lengths(shingle_hashes, lengths, size)).alias("hash"))
    candidates = saved(hashed.join(sketches, "hash").select("doc_id", "item_id").distinct(), "leak-candidates")

    suspects = texts.select("doc_id", "text").join(candidates.select("doc_id").distinct(), "doc_id", "left_semi")
    held = suspects.select("doc_id", words(F.col("text")).alias("words")).select("doc_id", _of_lengths(shingle_texts, lengths, size).alias("doc"))
    pairs = held.join(candidates, "doc_id").join(items, "item_id")
    share = F.size(F.array_intersect("item", "doc")) / F.size("item")
    found = pairs.select("doc_id", "item_id", share.alias("containment")).where(F.col("containment") >= containment)
    return found.groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, min_words: int = LEAK_WORDS) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item of at least ``min_words`` words.

    Rows without ``doc_id`` or text stay, and repeated rows stay or go together.
    """
    long = benchmark.where(F.size(words(F.col("text"))) >= min_words)
    leaked = saved(find_leaks(docs, long).select("doc_id").distinct(), "leaked-documents")
    return docs.join(leaked, "doc_id", "left_anti").select(*docs.columns)
