"""How far the word use of a language's sources lies apart, in exact integer arithmetic."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.text import by_bytes, words
from ledgerline.session import materialize

# Documents of a language that must have a term.
LEAST_DOCUMENTS = 30
# Terms of a language that one task multiplies, and rows of one matrix product.
TASK_TERMS = 4096
BLOCK_TERMS = 128
TOP_TERMS = 50
UNIT = 1_000_000_000
SMOOTHING = 5

# Terms are runs of letters A-Z in either case and characters beyond ASCII: all
# other bytes become spaces, and capital letters small ones.
TERM_BYTES = bytes(b if b > 127 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))


def spaced_terms(texts: pa.Array) -> pa.Array:
    """The texts with their terms in lower case and spaces for everything else."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    changed = data.slice(ends[0], ends[-1] - ends[0]).to_pybytes().translate(TERM_BYTES) if data else b""
    return pa.Array.from_buffers(texts.type, len(texts), [None, pa.py_buffer(ends - ends[0]), pa.py_buffer(changed)])


def count_terms(docs: DataFrame) -> DataFrame:
    """How often each ``lang`` and ``source`` uses each term (``n``), and in how many documents (``docs``)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches):
            found, each = words(spaced_terms(batch.column("text")))
            terms = found.dictionary_encode()
            sides = [batch.column(name).dictionary_encode() for name in ("lang", "source")]
            lang, source = (side.indices.to_numpy().astype(np.int64) for side in sides)
            width = max(len(terms.dictionary), 1)
            text = np.repeat(np.arange(len(each)), each)
            pairs, times = np.unique(text * width + terms.indices.to_numpy(), return_counts=True)
            group = (lang * max(len(sides[1].dictionary), 1) + source)[pairs // width]
            keys, first, member = np.unique(group * width + pairs % width, return_index=True, return_inverse=True)
            document = pairs[first] // width
            yield pa.RecordBatch.from_arrays(
                [sides[0].dictionary.take(pa.array(lang[document])), sides[1].dictionary.take(pa.array(source[document])),
                 terms.dictionary.take(pa.array(keys % width)).cast(pa.string()),
                 pa.array(np.bincount(member, times, len(keys)).astype(np.int64)),
                 pa.array(np.bincount(member, minlength=len(keys)))], ["lang", "source", "term", "n", "docs"])

    counted = docs.mapInArrow(count, "lang string, source string, term string, n long, docs long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def price(n: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of ``n`` in ``total`` as a whole number of billionths, and one."""
    share = F.call_function("div", (n.cast("decimal(27,0)") + SMOOTHING) * F.lit(UNIT).cast("decimal(10,0)"),
                            F.greatest(total.cast("decimal(27,0)") + terms * SMOOTHING, F.lit(1)))
    return share + 1


def joint_values(table: pa.Table) -> pa.Table:
    """Sum over some terms of a language how far each pair of its sources lies apart.

    The rows give the price of each source's ``term``; a null term is the price
    of those that the source lacks. Every source has one column for each of its
    price levels, which marks the terms at that level. These columns multiplied
    by their transpose count the terms for every pair of levels, so a
    difference is computed once per pair of levels instead of once per term.
    """
    source, term = (table[name].combine_chunks().dictionary_encode() for name in ("source", "term"))
    column = source.indices.to_numpy()
    value = table["price"].to_numpy()
    lacking = np.asarray(term.indices.is_null())
    prices = np.zeros((len(term.dictionary), len(source.dictionary)), np.int64)
    prices[:, column[lacking]] = value[lacking]
    prices[term.indices.filter(pa.array(~lacking)).to_numpy(), column[~lacking]] = value[~lacking]
    # Terms that are about equally frequent share levels, which keeps the products small.
    prices = prices[np.argsort(prices.sum(axis=1))]
    count = prices.shape[1]
    sums = np.zeros((count, count), np.int64)
    for start in range(0, len(prices), BLOCK_TERMS):
        block = prices[start:start + BLOCK_TERMS]
        levels, level = np.unique(block + (np.arange(count) << 32), return_inverse=True)
        marks = np.zeros((len(block), len(levels)), np.float32)
        marks[np.arange(len(block))[:, None], level.reshape(block.shape)] = 1
        begins = np.searchsorted(levels, np.arange(count + 1) << 32)
        level_price = levels & (1 << 32) - 1
        for one in range(count - 1):
            own, others = slice(begins[one], begins[one + 1]), slice(begins[one + 1], None)
            joint = (marks[:, own].T @ marks[:, others]).astype(np.int64)
            apart = np.abs(level_price[own, None] - level_price[others])
            sums[one, one + 1:] += np.add.reduceat((joint * apart).sum(axis=0), begins[one + 1:-1] - begins[one + 1])
    left, right = np.triu_indices(count, 1)
    lang = pa.repeat(table["lang"][0], len(left))
    return pa.table({"lang": lang, "source": source.dictionary.take(pa.array(left)),
                     "item": source.dictionary.take(pa.array(right)), "value": sums[left, right]})


def audit_sources(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                  least_documents: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Compare the term frequencies of each language's sources with each other and with the language.

    A language's terms are those in at least ``least_documents`` of its
    documents. Each source, and the language as a whole, gives every term a
    price: its smoothed share in billionths. Returns ``lang, source, part, item,
    value, rank``. Part ``pair`` has every other source of the language with the
    sum of all price differences; part ``term`` the ``top`` terms whose price
    lies above the language's, with that difference. Rank 1 is the largest
    value; equal ones are in the order of their items.

    Null texts, languages and sources count as empty ones. A source without
    terms, or a language without any, still has its pairs. Repeated rows are
    documents of their own, an empty table gives no rows, and other columns are
    not read.
    """
    source = docs.select(*[F.coalesce(docs[name], F.lit("")).alias(alias) for name, alias in
                           ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    counts = materialize(count_terms(source))
    spread = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"))
    kept = materialize(counts.drop("docs").join(spread.where(F.col("docs") >= least_documents).drop("docs"), ["lang", "term"]))
    languages = kept.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("n").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = materialize(source.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
                         .join(languages, "lang", "left").na.fill(0))
    blocks = F.ceil(F.greatest("terms", F.lit(1)) / TASK_TERMS).cast("int")
    priced = kept.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", price(F.col("n"), F.col("total"), F.col("terms")).alias("price"),
        price(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("lang_price"),
        F.pmod(F.xxhash64("term"), blocks).cast("int").alias("block"))
    lacking = groups.select("lang", "source", F.lit(None).cast("string").alias("term"),
                            price(F.lit(0), F.col("total"), F.col("terms")).alias("price"),
                            F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"))
    half = (priced.drop("lang_price").unionByName(lacking).groupBy("lang", "block")
            .applyInArrow(joint_values, "lang string, source string, item string, value long")
            .groupBy("lang", F.least("source", "item").alias("source"), F.greatest("source", "item").alias("item")).agg(F.sum("value").alias("value")))
    both = F.inline(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item"))))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    pairs = half.select("lang", "value", both).withColumn("rank", rank)
    above = priced.where("price > lang_price").select(
        "lang", "source", F.col("term").alias("item"), (F.col("price") - F.col("lang_price")).alias("value"))
    terms = above.withColumn("rank", rank).where(F.col("rank") <= top)
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).select(*columns).union(
        terms.withColumn("part", F.lit("term")).select(*columns))
