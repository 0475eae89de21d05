"""Exact Jaccard self-join of documents on word shingles, by universe partition.

Two sets with a Jaccard similarity of at least 3/4 differ in at most a seventh
of their joint size. Hashing splits the universe into more segments than that
(their number depends on the size band), so two similar sets agree on whole
segments, and only sets that share one are compared. Which segments a document
is indexed under follows their cost: segments of only common shingles are left
out where enough others remain; otherwise they join in; where many segments are
empty, every segment is indexed with its one-deletion neighbourhood, which
tolerates a difference in each. Every candidate is verified on the whole texts.

Sets are known by a 64-bit fingerprint, so copies are one node of the graph.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from branchlens.llm.batches import tidy
from branchlens.llm.components import connected
from branchlens.llm.storage import settle
from branchlens.llm.textarrays import PIECE_BYTES, SPACED_WORD, Words, mix, pieces, shingle_sets

WORDS = 5
COMMON = 0.001  # share of all documents from which a shingle counts as common
PART_SIGNATURES = 1 << 20
# A task indexes so many bytes of text at a time, and sends its signatures on when
# it holds so many: its memory does not grow with the rows or texts of a batch.
INDEXED_BYTES = 1 << 20
BLOCK_SIGNATURES = 1 << 19
SKETCH = ", ".join(f"s{i} long" for i in range(8)) + ", wide array<bigint>"
# Sets from this size on also have a sketch that grows with them.
LARGE = 512
# Rows of three numbers each that may be broadcast.
FEW_TEXTS = 1 << 20
# Smallest groups of each set that tell where a pair was met before.
FIRST_GROUPS = 16
U = np.uint64


def size_bands(largest: int) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest set size of each band; sizes of one band and of the
    next above can be similar. Sets of one or two shingles are similar only to
    copies and have no band."""
    low, bands = 3, []
    while low <= largest:
        bands.append((low, low + low // 3))
        low = bands[-1][1] + 1
    return tuple(np.array(bands or [(3, 4)], dtype=np.int64).T)


def segment_signatures(sets: list[np.ndarray], common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(document, signature): what each shingle set is indexed under."""
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    low, high = size_bands(int(sizes.max(initial=0)))
    band_of = np.searchsorted(low, sizes, side="right") - 1
    documents, signatures = [np.zeros(0, np.int64)], [np.zeros(0, U)]
    for below in (0, 1):
        band = band_of - below
        docs = np.flatnonzero((band >= 0) & (3 * sizes <= 4 * high[np.maximum(band, 0)]))
        if not len(docs):
            continue
        band = band[docs]
        most_apart = high[band] // 3
        segments = np.ceil(1.3 * (most_apart + 1)).astype(np.int64)
        base = np.concatenate(([0], np.cumsum(segments)))
        hashes = np.concatenate([sets[d] for d in docs])
        doc = np.repeat(np.arange(len(docs)), sizes[docs])
        at = base[doc] + ((hashes >> U(32)) * segments[doc].astype(U) >> U(32)).astype(np.int64)
        value = mix(hashes + U(1))
        content = np.zeros(base[-1], dtype=U)
        np.add.at(content, at, value)
        count = np.bincount(at, minlength=base[-1])
        place = np.minimum(np.searchsorted(common, hashes), max(len(common) - 1, 0))
        rare = common[place] != hashes if len(common) else np.ones(len(hashes), dtype=bool)
        telling = np.bincount(at[rare], minlength=base[-1]) > 0
        owner = np.repeat(np.arange(len(docs)), segments)
        name = mix((np.arange(base[-1]) - base[owner]).astype(U) * U(1 << 20) + band[owner].astype(U) * U(4))

        def emit(which: np.ndarray, what: np.ndarray, kind: int) -> None:
            documents.append(docs[owner[which]])
            signatures.append(mix(what ^ (name[which] + U(kind))))

        sure = lambda held: np.add.reduceat(held.astype(np.int64), base[:-1]) > most_apart
        emit(np.flatnonzero(telling), content[telling], 0)
        costly = ~sure(telling)
        full = np.flatnonzero((count > 0) & costly[owner])
        emit(full, content[full], 1)
        sparse = costly & ~sure(count > 0)
        if sparse.any():
            whole = np.flatnonzero(sparse[owner])
            less = np.flatnonzero(sparse[owner[at]])
            which = np.concatenate((whole, at[less]))
            what = np.concatenate((content[whole], content[at[less]] - value[less]))
            # Where enough segments hold two shingles, what is left empty is no hint.
            enough = np.add.reduceat((count > 1).astype(np.int64), base[:-1]) > most_apart // 2
            keep = (what != 0) | ~enough[owner[which]]
            emit(which[keep], what[keep], 2)
    return np.concatenate(documents), np.concatenate(signatures)


def fingerprint(shingles: np.ndarray) -> int:
    return int(mix(np.array([mix(shingles + U(7)).sum() + U(len(shingles))], dtype=U)).view(np.int64)[0])


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """Eight 64-bit words of parities: the sketches of two sets differ in no more
    bits than the sets differ in shingles."""
    odd = np.bincount((shingles >> U(64 - 9)).astype(np.int64), minlength=512) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def wide_sketch(shingles: np.ndarray) -> np.ndarray | None:
    """Parities of a large set in one to two bits per shingle. The two halves of a
    sketch joined by XOR are the sketch of half the length."""
    if len(shingles) < LARGE:
        return None
    bits = 64 << (len(shingles) // 64).bit_length()
    odd = np.bincount((shingles & U(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def may_be_alike(a: str, b: str) -> Column:
    """False only for two sets, given by the prefixes of their ``facts`` columns,
    that sizes or sketches prove to share too little."""
    x, y = (lambda c: F.col(f"{a}.{c}")), (lambda c: F.col(f"{b}.{c}"))
    most = x("n") + y("n")  # over seven: the most shingles that only one of them has
    apart = sum((F.bit_count(x(f"s{i}").bitwiseXOR(y(f"s{i}"))) for i in range(8)), F.lit(0))
    words = F.least(F.size(x("wide")), F.size(y("wide")))
    part = lambda c, i: F.get(c, i).bitwiseXOR(F.coalesce(F.get(c, i + words), F.lit(0).cast("long")))
    wide = F.aggregate(
        F.sequence(F.lit(0), words - 1), F.lit(0),
        lambda n, i: n + F.bit_count(part(x("wide"), i).bitwiseXOR(part(y("wide"), i))),
    )
    large = x("wide").isNotNull() & y("wide").isNotNull()
    return (4 * F.least(x("n"), y("n")) >= 3 * F.greatest(x("n"), y("n"))) & (7 * apart <= most) & F.when(large, 7 * wide <= most).otherwise(True)


def text_sets(texts: pa.Array, limit: int = PIECE_BYTES) -> Iterator[tuple[int, list[np.ndarray]]]:
    """(first row, shingle sets) of the texts, piece by piece."""
    for begin, _, data, offsets in pieces(texts, limit):
        yield begin, list(shingle_sets(Words(data, offsets, SPACED_WORD), WORDS))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin, sets in text_sets(batch["text"]):
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"].slice(begin, len(sets)), "text_hash": batch["text_hash"].slice(begin, len(sets)),
                "n_shingles": np.array([len(s) for s in sets], dtype=np.int64),
                "node": np.array([fingerprint(s) for s in sets], dtype=np.int64),
                **{f"s{i}": column for i, column in enumerate(np.array([parity_sketch(s) for s in sets]).T.copy())},
                "wide": pa.array([wide_sketch(s) for s in sets], pa.list_(pa.int64())),
            })


def common_shingles(texts: DataFrame, documents: int) -> np.ndarray:
    """Shingles of about a thousandth of all documents or more: at most a
    thousand times the mean set size, however large the corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, sets in text_sets(batch["text"]):
                shingle, n = np.unique(np.concatenate(sets), return_counts=True)
                often = n >= max(2, COMMON * len(sets))
                yield pa.RecordBatch.from_pydict({"shingle": shingle[often].view(np.int64), "n": n[often]})

    found = texts.select("text").mapInArrow(tidy(count), "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    kept = found.filter(F.col("n") >= max(10, int(COMMON * documents))).select("shingle").toPandas()
    return np.sort(kept["shingle"].to_numpy(dtype=np.int64).view(U))


def signature_blocks(batches: Iterator[pa.RecordBatch], common: np.ndarray, parts: int) -> Iterator[pa.RecordBatch]:
    """What the texts are indexed under, as one row per part of the signatures."""
    for batch in batches:
        held: set[int] = set()
        nodes, keys, waiting = [], [], 0
        for _, sets in text_sets(batch["text"], INDEXED_BYTES):
            new = {node: s for s in sets if len(s) > 2 and (node := fingerprint(s)) not in held}
            held.update(new)
            doc, signature = segment_signatures(list(new.values()), common)
            nodes.append(np.array(list(new), dtype=np.int64)[doc])
            keys.append(signature)
            waiting += len(signature)
            if waiting >= BLOCK_SIGNATURES:
                yield _blocks(np.concatenate(nodes), np.concatenate(keys), parts)
                nodes, keys, waiting = [], [], 0
        if waiting:
            yield _blocks(np.concatenate(nodes), np.concatenate(keys), parts)


def _blocks(node: np.ndarray, key: np.ndarray, parts: int) -> pa.RecordBatch:
    part = (key % U(parts)).astype(np.int64)
    order = np.lexsort((node, part))
    node, key, part = node[order], key[order] >> U(16), part[order]
    cuts = np.searchsorted(part, np.arange(parts + 1))
    low, high = key.astype("<u4"), (key >> U(32)).astype("<u2")
    turn = np.concatenate(([True], (node[1:] != node[:-1]) | (part[1:] != part[:-1]))) if len(node) else np.zeros(0, bool)
    rows = {"part": [], "nodes": [], "counts": [], "low": [], "high": []}
    for p in range(parts):
        a, b = cuts[p], cuts[p + 1]
        if a < b:
            first = np.flatnonzero(turn[a:b])
            row = (p, node[a:b][first], np.diff(np.append(first, b - a)).astype("<u2"), low[a:b], high[a:b])
            for name, x in zip(rows, row):
                rows[name].append(x if name == "part" else x.tobytes())
    return pa.RecordBatch.from_arrays(
        [pa.array(rows["part"], pa.int32()), *(pa.array(rows[n], pa.binary()) for n in list(rows)[1:])], names=list(rows)
    )


def shared_segments(texts: DataFrame, common: np.ndarray, parts: int) -> DataFrame:
    """Distinct groups (``nodes``, sorted) of different sets with a signature in common."""
    sent = texts.sparkSession.sparkContext.broadcast(common)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return signature_blocks(batches, sent.value, parts)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list] = {}
        for batch in batches:
            for row in batch.to_pylist():
                waiting.setdefault(row["part"], []).append(row)
        seen: set[bytes] = set()
        for rows in waiting.values():
            read = lambda name, kind: np.concatenate([np.frombuffer(r[name], kind) for r in rows])
            node = np.repeat(read("nodes", np.int64), read("counts", "<u2"))
            key = read("low", "<u4").astype(U) | (read("high", "<u2").astype(U) << U(32))
            order = np.argsort(key)
            order = order[_repeated(key[order])]
            order = order[np.lexsort((node[order], key[order]))]
            node, key = node[order], key[order]
            new = np.concatenate(([True], (node[1:] != node[:-1]) | (key[1:] != key[:-1]))) if len(node) else np.zeros(0, bool)
            node, key = node[new], key[new]
            for group in np.split(node, np.flatnonzero(key[1:] != key[:-1]) + 1):
                if len(group) > 1 and (name := group.tobytes()) not in seen:
                    seen.add(name)
        groups = [np.frombuffer(name, np.int64) for name in seen]
        for i in range(0, len(groups), 10_000):
            yield pa.RecordBatch.from_pydict({"nodes": pa.array(groups[i : i + 10_000], pa.list_(pa.int64()))})

    blocks = texts.select("text").mapInArrow(tidy(index), "part int, nodes binary, counts binary, low binary, high binary")
    return blocks.repartition(parts, "part").mapInArrow(tidy(meet), "nodes array<bigint>").distinct()


def _repeated(sorted_keys: np.ndarray) -> np.ndarray:
    same = sorted_keys[1:] == sorted_keys[:-1]
    out = np.zeros(len(sorted_keys), dtype=bool)
    out[1:] |= same
    out[:-1] |= same
    return out


def verified(pairs: DataFrame, facts: DataFrame, rows: DataFrame) -> DataFrame:
    """The pairs (a, b) of nodes whose whole texts are similar enough. Only texts
    that take part in a pair are looked up."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = np.zeros(len(batch), dtype=bool)
            left = (s for _, sets in text_sets(batch["text_a"]) for s in sets)
            right = (s for _, sets in text_sets(batch["text_b"]) for s in sets)
            for i, (a, b) in enumerate(zip(left, right)):
                both = np.concatenate((a, b))
                both.sort()
                common = int((both[1:] == both[:-1]).sum())
                good[i] = 100 * common >= 75 * (len(both) - common)
            yield pa.RecordBatch.from_arrays([batch["a"].filter(pa.array(good)), batch["b"].filter(pa.array(good))], names=["a", "b"])

    used = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    first = settle(facts.join(used, "node").select("node", "one.*"), "first")
    # A short list of texts goes to the documents; otherwise they meet in a shuffle.
    first = F.broadcast(first) if first.count() <= FEW_TEXTS else first
    texts = settle(rows.join(first, ["doc_id", "text_hash"]).select("node", "text"), "texts").dropDuplicates(["node"])
    a = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    b = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(a, "a").join(b, "b").select("a", "b", "text_a", "text_b").mapInArrow(tidy(compare), "a long, b long")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, text_hash, n_shingles, component_id, first_hash) of every document.

    Documents link at a Jaccard similarity of 3/4 or more of their five-word
    shingle sets (words are cut at ASCII white space, A-Z in lower case; fewer
    words are one shingle). ``component_id`` is the smallest id that links lead
    to, ``first_hash`` the hash of that document's text. Null texts and texts
    without words link with nothing. A null id is smaller than any other.
    """
    least = -(2**63)
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(least)).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    rows = rows.withColumn("text_hash", F.xxhash64("text"))
    known = settle(rows.mapInArrow(tidy(_describe), f"doc_id long, text_hash long, n_shingles long, node long, {SKETCH}"), "sets")
    total = known.agg(F.count("*").alias("docs"), F.sum("n_shingles").alias("shingles")).first()
    parts = max(256, (total["shingles"] or 0) // PART_SIGNATURES)
    groups = shared_segments(rows, common_shingles(rows, total["docs"]), parts)
    members = settle(groups.select(F.xxhash64("nodes").alias("group"), F.explode("nodes").alias("node")), "members")

    # What is known of every set that shares a signature with another.
    earliest = F.min(F.struct("doc_id", "text_hash")).alias("one")
    marks = [F.first(c).alias(c) for c in (*(f"s{i}" for i in range(8)), "wide")]
    shared = known.filter("n_shingles > 0").join(members.select("node").distinct(), "node", "left_semi")
    facts = settle(shared.groupBy("node").agg(F.first("n_shingles").alias("n"), *marks, earliest), "facts")
    side = lambda name: facts.select(F.col("node").alias(name), F.struct("n", *(f"s{i}" for i in range(8)), "wide").alias(f"of_{name}"))

    # First each set against the most connected one of its groups: the text that
    # copies were made from shares more with each of them than they do in pairs.
    degree = members.groupBy("node").agg(F.count("*").alias("degree"))
    centre = members.join(degree, "node").groupBy("group").agg(F.max(F.struct("degree", "node")).alias("top"))
    near = members.join(centre, "group").filter(F.col("top.node") != F.col("node"))
    tried = near.groupBy("node").agg(F.max("top").alias("top"))
    tried = tried.select(F.least("node", "top.node").alias("a"), F.greatest("node", "top.node").alias("b")).distinct()
    tried = settle(tried.join(side("a"), "a").join(side("b"), "b").filter(may_be_alike("of_a", "of_b")).select("a", "b"), "tried")
    links = settle(verified(tried, facts, rows), "links")
    roots = connected(links)

    # Then all other pairs of a group that links do not join yet. A pair that shares
    # many groups counts in the smallest one that both sets list among their first.
    placed = members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    mixed = placed.groupBy("group").agg(F.min("root").alias("x"), F.max("root").alias("y")).filter("x != y").select("group")
    open_ = settle(placed.join(mixed, "group"), "open")
    firsts = open_.groupBy("node").agg(F.slice(F.array_sort(F.collect_set("group")), 1, FIRST_GROUPS).alias("firsts"))
    open_ = open_.join(facts.drop("one").join(firsts, "node"), "node")
    x, y = open_.alias("x"), open_.alias("y")
    unlinked = (F.col("x.group") == F.col("y.group")) & (F.col("x.node") < F.col("y.node")) & (F.col("x.root") != F.col("y.root"))
    met = F.coalesce(F.array_min(F.array_intersect("x.firsts", "y.firsts")) < F.col("x.group"), F.lit(False))
    rest = x.join(y, unlinked & may_be_alike("x", "y") & ~met).select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()
    rest = settle(rest.join(tried, ["a", "b"], "left_anti"), "rest")
    more = settle(verified(rest, facts, rows), "more")
    if not more.isEmpty():
        roots = connected(links.union(more))

    home = known.select("doc_id", "text_hash", "n_shingles", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = home.filter("n_shingles > 0").groupBy("root").agg(earliest)
    alone = F.struct("doc_id", "text_hash")
    found = home.join(smallest, "root", "left").withColumn("one", F.when(F.col("n_shingles") > 0, F.col("one")).otherwise(alone))
    real = lambda c: F.when(c != least, c)
    return found.select(
        real(F.col("doc_id")).alias("doc_id"), "text_hash", "n_shingles",
        real(F.col("one.doc_id")).alias("component_id"), F.col("one.text_hash").alias("first_hash"),
    )


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with only the first document of each near-duplicate group; of
    rows with equal id and text one stays."""
    groups = near_duplicate_groups(docs, id_col, text_col)
    first = groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id")) & (F.col("text_hash") == F.col("first_hash")))
    first = first.select(F.coalesce("doc_id", F.lit(-(2**63))).alias("id"), F.col("text_hash").alias("hash")).distinct()
    rows = docs.select(
        F.struct(*docs.columns).alias("row"), F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63))).alias("id"),
        F.xxhash64(F.col(text_col).cast("string")).alias("hash"),
    )
    # The join leaves equal keys side by side, where numbering them costs no shuffle.
    number = F.row_number().over(Window.partitionBy("id", "hash").orderBy("id"))
    return rows.join(first, ["id", "hash"]).withColumn("number", number).filter("number = 1").select("row.*")
