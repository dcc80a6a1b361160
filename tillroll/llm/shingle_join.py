"""Similarity join on word shingles by T-occurrence search.

Two texts with a Jaccard similarity of at least ``PERCENT`` / 100 must have many
shingles in common: at least T of a text's n.  The join finds all such pairs'
connected groups, exactly, in these steps:

1. Every distinct set of shingles is dealt by shingle into buckets, where the
   length of each shingle's inverted list is counted.  Shingles in only one set
   end here.
2. A text with fewer than T shared shingles has no partner.  The others order
   their shared shingles by list length; two similar texts have one in common
   even among the first ``shared - T + 1`` (their prefixes).
3. Texts that share a prefix shingle are candidates.  First each is compared
   with one or two hubs of its lists, which ties most groups of copies
   together; then every candidate pair between different groups is compared.
4. Comparing is a T-occurrence search (DivideSkip): the query's short lists are
   merged with a heap, its longest lists are only probed by binary search for
   texts that can still reach T.

Two similar texts meet first at some shingle of their ordered lists; what follows
it in the shorter rest bounds what they have in common, and candidates are
dropped where that cannot suffice.

Equal sets are one member throughout, so copies never meet each other.  Shingles
are 64-bit fingerprints; compared are 40 bits and the bucket's number, whose
length grows with the corpus.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.tables import read_table, saved, small, unused
from tillroll.llm.words import mix, word_hashes

WORDS = 5
PERCENT = 75
BLOCK_SHINGLES = 1_500_000
BLOCK_TEXTS = 60_000
BUCKET_BYTES = 3 << 20
# Lists of one block longer than this are counted where they are instead of being dealt out.
LONG_LIST = 32
SEARCH_TEXTS = 256
LOW40 = np.uint64((1 << 40) - 1)
# At most so many pairs (20 bytes each) are sent to every task.
BROADCAST_PAIRS = 400_000


def shingles(words: np.ndarray, size: int = WORDS) -> np.ndarray:
    """Sorted distinct fingerprints of ``size`` consecutive words, or of all words if there are fewer."""
    if not len(words):
        return words
    width = min(size, len(words))
    total = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for k in range(width):
        total = total * np.uint64(0xD6E8FEB86659FD93) + words[k:len(words) - width + 1 + k]
    return np.unique(mix(total))


def least_overlap(n: int | np.ndarray, percent: int = PERCENT) -> int | np.ndarray:
    """Shingles that a set of ``n`` has in common with any similar set."""
    return (percent * n + 99) // 100


def _packed(keys: np.ndarray) -> bytes:
    return keys.view(np.uint8).reshape(-1, 8)[:, :5].tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // 5, 8), np.uint8)
    wide[:, :5] = np.frombuffer(data, np.uint8).reshape(-1, 5)
    return wide.reshape(-1).view(np.uint64)


def _table(schema: pa.Schema, **columns) -> pa.RecordBatch:
    """A batch of ``schema`` in which the columns not given are null."""
    rows = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays([
        pa.nulls(rows, field.type) if field.name not in columns else columns[field.name]
        if isinstance(columns[field.name], pa.Array) else pa.array(columns[field.name], field.type)
        for field in schema], schema=schema)


def shared_shingles(docs: DataFrame, id_col: str, text_col: str, words: int, percent: int) -> DataFrame:
    """``id, n, sig, weight, prefix, terms`` per row of ``docs``.

    ``sig`` identifies the set; ``weight`` is high if many other sets have its shingles.  ``terms`` holds the shared shingles, rarest
    first, if there are enough of them for a partner; of equal sets in one block
    only one has them.
    """
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    bits = max(5, min(40, math.ceil(math.log2(size / BUCKET_BYTES + 1))))
    shift = np.uint64(64 - bits)
    id_kind = docs.schema[id_col].dataType.simpleString()
    dealt_kind = f"bucket bigint, block bigint, idx int, id {id_kind}, n bigint, sig bigint, owners binary, keys binary, counts binary"

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 24
        schema = ids = None
        sets, sizes, sigs, seen, held = [], [], [], set(), 0

        def flush() -> Iterator[pa.RecordBatch]:
            home = ((block >> 24) + (block & 0xFFFFFF) * 31) & ((1 << bits) - 1)
            count = len(sizes)
            yield _table(schema, bucket=[home] * count, block=[block] * count, idx=np.arange(count, dtype=np.int32),
                         id=pa.concat_arrays(ids), n=np.array(sizes, np.int64), sig=np.array(sigs, np.uint64).view(np.int64))
            if not held:
                return
            keys = np.concatenate([own for _, own in sets])
            owners = np.repeat(np.array([k for k, _ in sets], np.uint16), [len(own) for _, own in sets])
            order = np.argsort(keys, kind="stable")
            keys, owners = keys[order], owners[order]
            starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            lengths = np.diff(np.append(starts, len(keys)))
            long = lengths > LONG_LIST
            inside = np.repeat(long, lengths)
            heads, counts = keys[starts[long]], lengths[long].astype(np.uint32)
            if inside.any():
                yield _table(schema, bucket=[home], block=[block], idx=np.array([-1], np.int32), owners=[owners[inside].tobytes()],
                             keys=[(keys[inside] & LOW40 | (keys[inside] >> shift) << np.uint64(40)).tobytes()])
            keys, owners = keys[~inside], owners[~inside]
            order = np.argsort(owners, kind="stable")
            order = order[np.argsort((keys[order] >> shift).astype(np.uint16 if bits <= 16 else np.uint64), kind="stable")]
            keys, owners = keys[order], owners[order]
            rows: dict[str, list] = {"bucket": [], "owners": [], "keys": [], "counts": []}
            for part, own, number in ((keys, owners, None), (heads, None, counts)):
                bucket = (part >> shift).astype(np.int64)
                cuts = np.concatenate([[0], np.flatnonzero(np.diff(bucket)) + 1, [len(part)]]) if len(part) else [0]
                for a, b in zip(cuts[:-1], cuts[1:]):
                    rows["bucket"].append(int(bucket[a]))
                    rows["keys"].append(_packed(part[a:b]))
                    # How many of the shingles each text owns, which takes less room than an owner for each.
                    rows["owners"].append(None if own is None else np.bincount(own[a:b]).astype(np.uint32).tobytes())
                    rows["counts"].append(None if number is None else number[a:b].tobytes())
            yield _table(schema, block=[block] * len(rows["bucket"]), **rows)

        for batch in batches:
            if schema is None:
                kinds = {"bucket": pa.int64(), "block": pa.int64(), "idx": pa.int32(), "id": batch.schema.field(id_col).type,
                         "n": pa.int64(), "sig": pa.int64(), "owners": pa.binary(), "keys": pa.binary(), "counts": pa.binary()}
                schema, ids = pa.schema(kinds.items()), []
            column = batch.column(id_col)
            for first, hashes, bounds in word_hashes(batch.column(text_col)):
                ids.append(column.slice(first, len(bounds) - 1))
                for a, b in zip(bounds[:-1], bounds[1:]):
                    own = shingles(hashes[a:b], words)
                    sig = int(mix(mix(own + np.uint64(977)).sum(dtype=np.uint64)[None])[0]) if len(own) else 0
                    if len(own) and sig not in seen:
                        seen.add(sig)
                        sets.append((len(sizes), own))
                        held += len(own)
                    sizes.append(len(own))
                    sigs.append(sig)
                # A piece of text holds at most about half a block.
                if held >= BLOCK_SHINGLES or len(sizes) >= BLOCK_TEXTS // 2:
                    yield from flush()
                    block += 1
                    ids, sets, sizes, sigs, seen, held = [], [], [], [], set(), 0
        if sizes:
            yield from flush()

    def count_lists(table: pa.Table) -> pa.Table:
        """Keep a bucket's shingles that several sets have, with the lengths of their lists."""
        rows = table.select(["bucket", "block", "owners", "keys", "counts", "idx"]).to_pylist()
        given = [row for row in rows if row["idx"] is None]
        kept = table.filter(pa.compute.is_valid(table["idx"])).drop_columns(["bucket"])
        if not given:
            return kept
        keys = [_unpacked(row["keys"]) for row in given]
        source = np.repeat(np.arange(len(given)), [len(own) for own in keys])
        owners = np.concatenate([np.zeros(len(own), np.uint16) if row["owners"] is None else np.repeat(
            np.arange(len(row["owners"]) // 4, dtype=np.uint16), np.frombuffer(row["owners"], np.uint32)) for row, own in zip(given, keys)])
        weight = np.concatenate([np.frombuffer(row["counts"], np.uint32) if row["counts"] is not None
                                 else np.ones(len(own), np.uint32) for row, own in zip(given, keys)])
        keys = np.concatenate(keys)
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        total = np.add.reduceat(weight[order].astype(np.int64), starts)
        lengths = np.repeat(np.minimum(total, 2**32 - 1).astype(np.uint32), np.diff(np.append(starts, len(keys))))
        order, keys, lengths = order[lengths > 1], keys[lengths > 1], lengths[lengths > 1]
        back = np.argsort(source[order], kind="stable")
        source, owners, keys, lengths = source[order][back], owners[order][back], keys[back], lengths[back]
        keys = keys | np.uint64(given[0]["bucket"] & 0xFFFFFF) << np.uint64(40)
        out: dict[str, list] = {"block": [], "owners": [], "keys": [], "counts": []}
        cuts = np.searchsorted(source, np.arange(len(given) + 1))
        for k in np.flatnonzero(np.diff(cuts)):
            part = slice(cuts[k], cuts[k + 1])
            out["block"].append(given[k]["block"])
            out["owners"].append(owners[part].tobytes() if given[k]["owners"] is not None else None)
            out["keys"].append(keys[part].tobytes())
            out["counts"].append(lengths[part].tobytes())
        return pa.concat_tables([kept, pa.Table.from_batches([_table(kept.schema, **out)])]) if out["block"] else kept

    def prefixes(table: pa.Table) -> pa.Table:
        """Per text of a block its shared shingles, if it has enough."""
        texts = table.filter(pa.compute.greater_equal(pa.compute.fill_null(table["idx"], -1), 0)).sort_by("idx")
        lists = [row for row in table.select(["idx", "owners", "keys", "counts"]).to_pylist() if row["idx"] in (None, -1)]
        n = texts["n"].to_numpy()
        owners, keys, lengths = [np.zeros(0, np.uint16)], [np.zeros(0, np.uint64)], [np.zeros(0, np.uint32)]
        heads = sorted((int(key), int(count)) for row in lists if row["idx"] is None and row["owners"] is None
                       for key, count in zip(np.frombuffer(row["keys"], np.uint64), np.frombuffer(row["counts"], np.uint32)))
        head_keys, head_counts = np.array([h[0] for h in heads], np.uint64), np.array([h[1] for h in heads], np.uint32)
        for row in lists:
            if row["owners"] is not None:
                own = np.frombuffer(row["keys"], np.uint64)
                owners.append(np.frombuffer(row["owners"], np.uint16))
                keys.append(own)
                lengths.append(np.frombuffer(row["counts"], np.uint32) if row["idx"] is None
                               else head_counts[np.searchsorted(head_keys, own)])
        owners, keys, lengths = map(np.concatenate, (owners, keys, lengths))
        shared = np.bincount(owners, minlength=len(n))
        enough = (shared >= least_overlap(n, percent)) & (n > 0) & (shared > 0)
        keep = enough[owners]
        owners, keys, lengths = owners[keep], keys[keep], lengths[keep]
        order = np.lexsort((keys, lengths, owners))
        offsets = np.concatenate([[0], np.cumsum(np.where(enough, shared, 0))]).astype(np.int32)
        terms = pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys[order].view(np.int64)), mask=pa.array(~enough))
        weight = np.bincount(owners, np.log(lengths), len(n)) / np.maximum(n, 1)
        return pa.table({"id": texts["id"], "n": texts["n"], "sig": texts["sig"], "weight": pa.array(weight.astype(np.float32)),
                         "prefix": pa.array((shared - least_overlap(n, percent) + 1).astype(np.int32)), "terms": terms})

    dealt = docs.select(id_col, text_col).mapInArrow(deal, dealt_kind)
    counted = dealt.groupBy("bucket").applyInArrow(count_lists, dealt_kind.removeprefix("bucket bigint, "))
    return saved(counted.groupBy("block").applyInArrow(
        prefixes, f"id {id_kind}, n bigint, sig bigint, weight float, prefix int, terms array<bigint>"), "shingle-sets")


def divide_skip(query: np.ndarray, texts: list[np.ndarray], needs: list[int]) -> list[int]:
    """Positions of the ``texts`` with at least ``needs`` of the query's terms.

    All arrays hold distinct terms; ``query`` is sorted.
    """
    owner = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
    terms = np.concatenate(texts)
    at = np.minimum(np.searchsorted(query, terms), len(query) - 1)
    hit = query[at] == terms
    order = np.lexsort((owner[hit], at[hit]))
    at, owner = at[hit][order], owner[hit][order]
    cuts = np.append(np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]])), len(at)) if len(at) else [0]
    lists = sorted((owner[a:b].tolist() for a, b in zip(cuts[:-1], cuts[1:])), key=len)
    least = min(needs)
    if len(lists) < least:
        return []
    # So many of the longest lists are only probed.
    aside = min(least - 1, int(least / (0.0085 * math.log2(len(lists[-1]) + 1) + 1)))
    short, long = lists[:len(lists) - aside], lists[len(lists) - aside:]
    found, last, count = [], -1, 0

    def reaches(text: int, count: int) -> bool:
        for left, own in zip(range(len(long), 0, -1), reversed(long)):
            if count >= needs[text] or count + left < needs[text]:
                break
            place = bisect_left(own, text)
            count += place < len(own) and own[place] == text
        return count >= needs[text]

    for text in heapq.merge(*short):
        if text != last:
            if last >= 0 and count + len(long) >= needs[last] and reaches(last, count):
                found.append(last)
            last, count = text, 0
        count += 1
    if last >= 0 and count + len(long) >= needs[last] and reaches(last, count):
        found.append(last)
    return found


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` of ``pairs`` whose sets are similar.

    ``a`` is the query of a search among its ``b``; many of them are split over
    several searches, so no task holds more than a few.
    """
    pairs = saved(pairs.distinct(), "pairs")
    searches = max(1, pairs.count() // SEARCH_TEXTS)
    parts = pairs.groupBy("a").agg(F.ceil(F.count("*") / SEARCH_TEXTS).cast("int").alias("parts"))
    wanted = pairs.join(parts, "a").select("a", F.pmod(F.hash("b"), "parts").alias("part"), "b")
    queries = parts.select("a", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("a").alias("b"))
    own = sets.select(F.col("sig").alias("b"), "n", "terms")
    rows = small(saved(wanted.unionByName(queries), "searches"), BROADCAST_PAIRS).join(own, "b").withColumn("search", F.pmod(F.hash("a", "part"), F.lit(searches)))

    def search(table: pa.Table) -> pa.Table:
        table = table.sort_by([("a", "ascending"), ("part", "ascending")]).combine_chunks()
        a, b, part, n = (table[name].to_numpy() for name in ("a", "b", "part", "n"))
        terms = table["terms"].combine_chunks() if table.num_rows else None
        values, offsets = terms.values.to_numpy(), terms.offsets.to_numpy()
        cuts = np.append(np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (part[1:] != part[:-1])])), len(a))
        found_a, found_b = [], []
        for start, end in zip(cuts[:-1], cuts[1:]):
            rows = range(start, end)
            at = next(k for k in rows if b[k] == a[k])
            others = [k for k in rows if k != at]
            if not others:
                continue
            # o / (n + m - o) >= percent / 100 in whole numbers.
            needs = [-(-percent * int(n[at] + n[k]) // (100 + percent)) for k in others]
            hits = divide_skip(np.sort(values[offsets[at]:offsets[at + 1]]), [values[offsets[k]:offsets[k + 1]] for k in others], needs)
            found_a += [int(a[at])] * len(hits)
            found_b += [int(b[others[k]]) for k in hits]
        return pa.table({"a": pa.array(found_a, pa.int64()), "b": pa.array(found_b, pa.int64())})

    return saved(rows.groupBy("search").applyInArrow(search, "a bigint, b bigint"), "similar")


def similar_sets(sets: DataFrame, percent: int) -> DataFrame:
    """``node, root`` for the sets (``sig, n, weight, prefix, terms``) that have a similar other set."""
    # Similar sets differ in size by less than one band.
    band = F.floor(F.log("n") / math.log(100 / percent) + 1e-9).cast("int")
    lists = sets.select("sig", "n", "weight", band.alias("band"), F.size("terms").alias("shared"),
                        F.posexplode(F.slice("terms", 1, F.col("prefix"))).alias("place", "term"))
    lists = lists.select("term", "sig", "n", "weight", "band", (F.col("shared") - F.col("place")).alias("rest"))
    several = lists.groupBy("term").agg(F.count("*").alias("length")).where("length > 1").select("term")
    lists = saved(lists.join(several, "term"), "prefix-lists")
    # The hub of a list is the set most like all others: of edited copies, the original.
    hubs = lists.groupBy("term", "band").agg(F.max(F.struct("weight", "sig")).alias("hub"), F.count("*").alias("length")).where("length > 1")
    met = (lists.join(hubs.select("term", "band", "hub"), ["term", "band"]).where("sig != hub.sig")
           .groupBy("sig", "hub").count().groupBy("sig")
           .agg(F.max(F.struct("count", "hub")).alias("often"), F.max("hub").alias("top")))
    met = saved(met.select("sig", F.col("often.hub.sig").alias("often"), F.col("top.sig").alias("top")), "hubs")
    tried = met.select(F.col("often").alias("a"), F.col("sig").alias("b")).unionByName(met.select(F.col("top").alias("a"), F.col("sig").alias("b")))
    first = similar_pairs(tried, sets, percent)
    grouped = connected_components(first)
    known = saved(lists.join(grouped.withColumnRenamed("node", "sig"), "sig", "left")
                  .withColumn("root", F.coalesce("root", "sig")), "grouped-lists")
    open_terms = known.groupBy("term").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high").select("term")
    left = saved(known.join(open_terms, "term").select("term", "sig", "n", "root", "band", "rest")
                 .where(f"{100 + percent} * rest >= {percent} * (n + ceil({percent} * n / 100))"), "open-lists")
    # Groups meet first: the sets of one group, however many share a shingle, are never compared with each other.
    # A group's smallest set and longest rest tell whether any of its sets can be similar to one of the other's.
    groups = left.groupBy("term", "root", "band").agg(F.min("n").alias("n"), F.max("rest").alias("rest"))
    others = groups.select("term", F.col("root").alias("root2"), F.col("band").alias("band2"), F.col("n").alias("n2"), F.col("rest").alias("rest2"),
                           F.explode(F.array(F.col("band") - 1, F.col("band"), F.col("band") + 1)).alias("band"))
    close = f"{100 + percent} * least(rest, rest2) >= {percent} * (n + n2)"
    meeting = saved(groups.join(others, ["term", "band"]).where(f"root < root2 AND {close}")
                    .select("term", "root", "band", "root2", "band2", "n2", "rest2"), "meeting-groups")
    right = left.select("term", F.col("sig").alias("sig2"), F.col("n").alias("n2"), F.col("root").alias("root2"),
                        F.col("band").alias("band2"), F.col("rest").alias("rest2"))
    # Of a large group only the sets that can be similar to one of the other group go on.
    able = meeting.join(left, ["term", "root", "band"]).where(close).drop("n2", "rest2")
    across = able.join(right, ["term", "root2", "band2"]).where(close).select(F.col("sig").alias("a"), F.col("sig2").alias("b"))
    second = similar_pairs(across, sets, percent)
    return connected_components(first.unionByName(second))


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS,
                   percent: int = PERCENT) -> DataFrame:
    """``id_col, n_shingles, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest identifier that can be reached over pairs
    of similar texts.  A text without words, or null, has no shingles and stands
    alone; rows without identifier take part but are nobody's ``component_id``
    unless all of their group lack one.
    """
    texts = shared_shingles(docs, id_col, text_col, words, percent)
    sets = saved(texts.where("terms IS NOT NULL").dropDuplicates(["sig"]).select("sig", "n", "weight", "prefix", "terms"), "sets")
    roots = saved(similar_sets(sets, percent), "set-groups")
    least = texts.where("n > 0").groupBy("sig").agg(F.min("id").alias("least")).join(
        roots.withColumnRenamed("node", "sig"), "sig", "left").withColumn("root", F.coalesce("root", "sig"))
    least = saved(least, "least")
    top = least.groupBy("root").agg(F.min("least").alias("component_id"))
    by_set = saved(least.join(top, "root").select("sig", "component_id"), "set-components")
    alone = F.when(F.col("n") == 0, F.col("id")).otherwise(F.col("component_id"))
    return (texts.select("id", "n", "sig").join(by_set, "sig", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), alone.alias("component_id")))


def without_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each group of similar texts, the one with the smallest identifier.

    Rows without identifier stay, and so do rows that repeat the kept one's.
    """
    name = unused(docs, "_dropped")
    dropped = (similar_groups(docs, id_col, text_col, **options).where(f"`{id_col}` != component_id")
               .select(F.col(id_col).alias(name)).distinct())
    return docs.join(saved(dropped, "similar-dropped"), F.col(id_col) == F.col(name), "left_anti")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of similar texts that every document belongs to."""
    return similar_groups(read_table(spark, folder, "documents"))
