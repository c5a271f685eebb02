"""How far the sources of a language differ in the terms they use, and which terms set a source apart."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pitchyard import storage
from pitchyard.llm.tasks import in_tasks
from pitchyard.operators.joins import stored_broadcast

#: A term must be in so many documents of a language.
MIN_DOCUMENTS = 10
#: Terms and sources that one task compares at most. More of either are dealt to further tasks.
TILE_TERMS = 8_192
BLOCK_SOURCES = 128
TOP_TERMS = 10
#: Different terms that a task counts before it hands its counts on.
TERMS_HELD = 300_000
#: A leaf of the quadtree is so many cells wide and high.
LEAF = 8
#: A-Z become a-z; a-z stay, as all that isn't ASCII; other bytes become spaces.
TERM_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x61 <= b <= 0x7A or b > 0x7F else 0x20 for b in range(256))
COUNT_SCHEMA = "lang string, source string, term string, n long, documents long"
FOUND_SCHEMA = "lang string, source string, part string, item string, value long"


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, documents): occurrences of each term, and the documents that have it.

    ``docs`` has lang, source and text. Terms are runs of letters and of anything that isn't ASCII, with A-Z lower-cased.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

        def counts() -> Iterator[pa.RecordBatch]:
            for (lang, source), (n, documents) in held.items():
                columns = [pa.array([lang] * len(n), pa.string()), pa.array([source] * len(n), pa.string()), pa.array(list(n), pa.binary()).cast(pa.string())]
                columns += [pa.array(n.values(), pa.int64()), pa.array([documents[t] for t in n], pa.int64())]
                yield pa.record_batch(columns, names=["lang", "source", "term", "n", "documents"])
            held.clear()

        for batch in batches:
            for lang, source, text in zip(batch[0].to_pylist(), batch[1].to_pylist(), batch[2], strict=True):
                terms = text.as_py().encode().translate(TERM_BYTES).split()
                n, documents = held[lang, source]
                n.update(terms)
                documents.update(set(terms))
                if sum(len(c) for c, _ in held.values()) > TERMS_HELD:
                    yield from counts()
        yield from counts()

    return in_tasks(docs.select("lang", "source", "text"), counted, COUNT_SCHEMA).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """``1 + floor(10^9 * (counts + 2) / totals)``, exact for totals below 9 * 10^15.

    Three digits at a time, so that nothing exceeds 64 bits.
    """
    rest, value = np.broadcast_to(counts + 2, np.broadcast(counts, totals).shape), np.int64(0)
    for _ in range(3):
        rest = rest * 1000
        value, rest = value * 1000 + rest // totals, rest % totals
    return 1 + value


def gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """How much two shares of a term differ, weighted by how common it is."""
    return np.square(p - q) // (p + q)


class Quadtrees:
    """K-squared trees, K being 2, side by side over a matrix of counts with few rows and many columns.

    ``filled[0]`` says which leaves, squares of ``LEAF`` by ``LEAF`` cells, hold a count; each further level
    joins two by two quadrants of the one before, until one quadrant spans all rows.
    """

    def __init__(self, counts: np.ndarray):
        n_rows, n_columns = counts.shape
        height = LEAF
        while height < n_rows:
            height *= 2
        self.shape = (height, -(-n_columns // height) * height)
        cells = np.zeros(self.shape, bool)
        cells[:n_rows, :n_columns] = counts > 0
        self.filled = [self.joined(cells, LEAF)]
        while len(self.filled[-1]) > 1:
            self.filled.append(self.joined(self.filled[-1], 2))

    @staticmethod
    def joined(cells: np.ndarray, k: int) -> np.ndarray:
        rows, columns = cells.shape
        return cells.reshape(rows // k, k, columns // k, k).any(axis=(1, 3))

    def pair_sums(self, p: np.ndarray, p_absent: np.ndarray) -> np.ndarray:
        """The sum of :func:`gap` over all columns for each pair of rows.

        ``p`` has the cells' shares; a row's share of a term it lacks is always ``p_absent``. Two rows' quadrants over
        the same columns are visited together. Where both are empty, all their columns have the same
        gap, which is counted and not computed; other quadrants are parted down to the leaves.
        """
        n_rows, n_columns = p.shape
        height, width = self.shape
        padded = np.ones(self.shape, np.int64)  # equal shares, so cells beyond the matrix add nothing
        padded[:n_rows, :n_columns] = p
        leaves = padded.reshape(height // LEAF, LEAF, width // LEAF, LEAF).transpose(0, 2, 1, 3)
        sums = np.zeros((height // LEAF, height // LEAF, LEAF, LEAF), np.int64)
        both_lack = np.zeros((height, height), np.int64)

        a = b = np.zeros(self.filled[-1].shape[1], np.int64)
        c = np.arange(len(a))
        for level in reversed(range(len(self.filled))):
            side = LEAF << level
            some = self.filled[level][a, c] | self.filled[level][b, c]
            empty = np.zeros((height // side, height // side), np.int64)
            np.add.at(empty, (a[~some], b[~some]), np.clip(n_columns - c[~some] * side, 0, side))
            both_lack += np.repeat(np.repeat(empty, side, axis=0), side, axis=1)
            a, b, c = a[some], b[some], c[some]
            if level:
                a, b, c = (np.add.outer(2 * x, half).ravel() for x, half in ((a, [0, 0, 0, 0, 1, 1, 1, 1]), (b, [0, 0, 1, 1, 0, 0, 1, 1]), (c, [0, 1] * 4)))
                wanted = (a <= b) & (b * side // 2 < n_rows)
                a, b, c = a[wanted], b[wanted], c[wanted]
        for first in range(0, len(a), 2048):
            i, j, k = (x[first : first + 2048] for x in (a, b, c))
            np.add.at(sums, (i, j), gap(leaves[i, k][:, :, None, :], leaves[j, k][:, None, :, :]).sum(axis=3))
        total = sums.transpose(0, 2, 1, 3).reshape(height, height)[:n_rows, :n_rows]
        total = total + both_lack[:n_rows, :n_rows] * gap(p_absent[:, None], p_absent[None, :])
        upper = np.triu(total)
        return upper + np.triu(total, 1).T


def compare(key: tuple, sources: pd.DataFrame, cells: pd.DataFrame) -> pd.DataFrame:
    """One tile: some terms of a language, and one or two blocks of its sources."""
    lang, tile, first, second = key
    sources = sources.sort_values("number", ignore_index=True)
    names = sources["source"].to_numpy()
    n_terms = int(sources["n_terms"].iloc[0]) if len(sources) else 0
    found = [pd.DataFrame({"source": [], "part": [], "item": [], "value": []})]
    if not sources.empty:
        terms, column = np.unique(cells["term"].to_numpy(dtype=object), return_inverse=True)
        counts = np.zeros((len(names), len(terms)), np.int64)
        counts[np.searchsorted(sources["number"], cells["number"]), column] = cells["n"]
        everywhere = np.zeros(len(terms), np.int64)
        everywhere[column] = cells["n_lang"]
        gaps = np.zeros((len(names), len(names)), np.int64)
        if n_terms:
            totals = sources["n_source"].to_numpy()[:, None] + 2 * n_terms
            p, p_absent = shares(counts, totals), shares(np.zeros(len(names), np.int64), totals[:, 0])
            alike = np.lexsort(counts > 0)  # terms of the same sources side by side leave larger quadrants empty
            gaps = Quadtrees(counts[:, alike]).pair_sums(p[:, alike], p_absent)
            # Terms that none of these sources has are in no tile. The first tile prices all terms as such, and each takes its own out.
            gaps += ((n_terms if tile == 0 else 0) - len(terms)) * gap(p_absent[:, None], p_absent[None, :])
        block = sources["block"].to_numpy()
        wanted = ~np.eye(len(names), dtype=bool) & ((first == second) | (block[:, None] != block[None, :]))
        i, j = np.nonzero(wanted)
        found.append(pd.DataFrame({"source": names[i], "part": "pair", "item": names[j], "value": gaps[i, j]}))
        if first == second and len(terms):
            q = shares(everywhere, np.int64(sources["n_all"].iloc[0] + 2 * n_terms))
            for row, name in enumerate(names):
                more = np.flatnonzero((counts[row] > 0) & (p[row] > q))
                value = gap(p[row, more], q[more])
                best = np.argsort(-value, kind="stable")[:TOP_TERMS]  # terms are in order, so ties are too
                found.append(pd.DataFrame({"source": name, "part": "term", "item": terms[more[best]], "value": value[best]}))
    return pd.concat(found).assign(lang=lang)[["lang", "source", "part", "item", "value"]]


def divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, tile_terms: int = TILE_TERMS, block_sources: int = BLOCK_SOURCES) -> DataFrame:
    """How far each source of ``docs`` (lang, source, text) is from the others of its language, and by which terms.

    Terms in fewer than ``min_documents`` documents of a language are left out there. Returns lang, source, part,
    item, value and rank. In part ``pair`` the item is another source and the value their distance over all terms;
    in part ``term`` it is a term that the source uses more than the language as a whole, up to ten of them. Ranks go by
    falling value, then by item. Null columns count as empty strings; repeated rows are separate documents.

    The matrix of sources and terms is cut into tiles that fit one task whatever its size.
    """
    spark = docs.sparkSession
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    of_term = Window.partitionBy("lang", "term")
    all_cells = term_counts(docs).withColumns({"n_lang": F.sum("n").over(of_term), "in_documents": F.sum("documents").over(of_term), "is_first": F.min("source").over(of_term) == F.col("source")})
    kept = storage.store(all_cells.where(F.col("in_documents") >= min_documents).drop("documents", "in_documents"), storage.new_work_dir(spark, "terms"))

    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("n_source"), F.count_if("is_first").alias("firsts"))
    known = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").fillna(0, ["n_source", "firsts"])
    of_lang = Window.partitionBy("lang")
    numbered = known.select(
        "lang", "source", "n_source",
        F.sum("n_source").over(of_lang).alias("n_all"),
        F.sum("firsts").over(of_lang).alias("n_terms"),
        (F.row_number().over(of_lang.orderBy("source")) - 1).alias("number"),
        F.ceil(F.count("*").over(of_lang) / block_sources).cast("int").alias("blocks"),
    )
    numbered = numbered.withColumn("block", F.floor(F.col("number") / block_sources).cast("int")).withColumn("tiles", F.greatest(F.lit(1), F.ceil(F.col("n_terms") / tile_terms)))
    sources = stored_broadcast(numbered, "sources")

    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    keys = ["lang", "tile", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second")]
    in_tiles = sources.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)).alias("tile")).select("*", other)
    in_tiles = in_tiles.select(*keys, "source", "number", "block", "n_source", "n_all", "n_terms")
    lookup = sources.select(*[F.col(c).alias(c) for c in ("lang", "source", "number", "block", "blocks", "tiles")])
    placed = kept.join(lookup, ["lang", "source"])
    placed = placed.withColumn("tile", F.pmod(F.xxhash64("term"), F.col("tiles"))).select("*", other).select(*keys, "number", "term", "n", "n_lang")

    tile = ["lang", "tile", "first", "second"]
    found = in_tiles.groupBy(tile).cogroup(placed.groupBy(tile)).applyInPandas(compare, FOUND_SCHEMA)
    summed = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return summed.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS))


def source_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sources of all ``documents`` compared within each language."""
    return divergence(spark.read.parquet(f"{tables_dir}/documents.parquet"))
