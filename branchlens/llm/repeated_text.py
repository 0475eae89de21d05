"""Removing passages that occur earlier in the corpus, byte for byte.

A byte goes when a string of ``span`` bytes around it starts earlier as well. The
places where texts can agree for that long are sorted like a suffix array, one
bucket at a time. Positions of a difference cover are sampled in every text: for any
two equal strings some sample lies at the same place in both. Samples that occur
once rule out the suffixes around them. The others are dealt to buckets by their
smallest sample and put in text order there: long ties are settled by the ranks of
the bytes further on, so equal strings, and only those, end up with one rank.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchlens.llm.batches import tidy
from branchlens.llm.storage import settle
from branchlens.llm.textarrays import mix, pieces

SPAN = 100
# Every difference modulo 57 is one of two of these numbers.
PERIOD, COVER = 57, np.array([0, 1, 3, 13, 32, 36, 43, 52])
PIECE = 1 << 20
BLOCK = 1 << 16
BUCKET = 1 << 21
# Whole suffixes take more memory to sort than samples do.
FINER = 4
U = np.uint64
_BYTES = mix(np.arange(1, 257, dtype=U))
_STEP = 0x9E3779B97F4A7C15


def string_hashes(data: np.ndarray, sizes: list[int]) -> list[np.ndarray]:
    """For each size: the hash of the ``size`` bytes from every position on
    (wrong where they reach past the end). Short blocks stay in the processor's cache."""
    out = [np.empty(len(data), dtype=U) for _ in sizes]
    for i in range(0, len(data), BLOCK):
        for whole, part in zip(out, doubled_hashes(data[i : i + BLOCK + max(sizes)], sizes)):
            whole[i : i + BLOCK] = part[:BLOCK]
    return out


def doubled_hashes(data: np.ndarray, sizes: list[int]) -> list[np.ndarray]:
    """``string_hashes`` of one block, by doubling."""
    power, length = _BYTES[data], 1
    out = [(np.zeros(len(data), dtype=U), 0) for _ in sizes]

    def after(a: np.ndarray, size_a: int, b: np.ndarray, size_b: int) -> np.ndarray:
        joined = a * U(pow(_STEP, size_b, 1 << 64))
        joined[: max(len(a) - size_a, 0)] += b[size_a:]
        return joined

    while length <= max(sizes):
        for i, size in enumerate(sizes):
            if size & length:
                have, done = out[i]
                out[i] = (after(have, done, power, length) if done else power, done + length)
        power, length = after(power, length, power, length), length * 2
    return [mix(h) for h, _ in out]


def agree(data: np.ndarray, at: np.ndarray, other: np.ndarray, span: int) -> np.ndarray:
    """Whether the ``span`` bytes from ``at`` and from ``other`` are surely equal.

    Neighbouring strings share most bytes, so a run of them needs one whole
    comparison, at its end; runs with any difference count as different.
    """
    if not len(at):
        return np.zeros(0, dtype=bool)
    follows = (np.diff(at) == 1) & (np.diff(other) == 1)
    begins, ends = np.flatnonzero(np.append(True, ~follows)), np.flatnonzero(np.append(~follows, True))
    same = data[at] == data[other]
    for i in range(1, span):
        same[ends] &= data[at[ends] + i] == data[other[ends] + i]
    return np.repeat(np.logical_and.reduceat(same, begins), ends - begins + 1)


def sample_hashes(data: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the ``size`` bytes from each position in ``at`` on."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    words = np.ndarray((len(data) + 1,), "<u8", buffer=padded, strides=(1,))
    width = min(8, size)
    out = np.zeros(len(at), dtype=U)
    for i in [*range(0, size - width, 8), size - width]:
        out = mix(out ^ (words[at + i] << U(64 - 8 * width)))
    return out


def earliest(keys: np.ndarray) -> np.ndarray:
    """For each key the first place where it stands."""
    order = np.argsort(keys)
    new = np.ones(len(keys), dtype=bool)
    new[1:] = keys[order][1:] != keys[order][:-1]
    begins, head = np.flatnonzero(new), np.empty(len(keys), dtype=np.int64)
    head[order] = np.repeat(np.minimum.reduceat(order, begins), np.diff(np.append(begins, len(keys))))
    return head


def string_ranks(data: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Ranks in byte order of the strings of ``size`` bytes that start at ``at``.

    Strings that tie are sorted by the bytes that follow, a few at a time; a string
    without a tie has its place. Once most ties are between copies, those are told
    by comparing whole runs and need no further look.
    """
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    words = np.ndarray((len(data) + 1,), ">u8", buffer=padded, strides=(1,))
    # The strings that still tie, group by group, and their places in byte order.
    left, place = np.arange(len(at)), np.arange(len(at))
    first, rank = place == 0, np.zeros(len(at), dtype=np.int64)
    done, compared = 0, False
    while done < size and len(left):
        begins, group = np.flatnonzero(first), np.cumsum(first) - 1
        width = min((64 - (len(begins) - 1).bit_length()) // 8, size - done)
        word = words[at[left] + done].astype(U) >> U(64 - 8 * width)
        done += width
        differ = np.bitwise_or.reduceat(word ^ word[begins][group], begins) > 0
        mixed = np.flatnonzero(differ[group])
        order = mixed[np.argsort(group[mixed].astype(U) << U(8 * width) | word[mixed])]
        left[mixed], word[mixed] = left[order], word[order]
        first[1:] |= word[1:] != word[:-1]
        begins, group = np.flatnonzero(first), np.cumsum(first) - 1
        rank[left] = place[begins][group]
        tied = ~(first & np.append(first[1:], True))
        if not compared and len(mixed) * 4 < len(left):
            compared, model = True, np.arange(len(at))
            model[left] = np.minimum.reduceat(left, begins)[group]
            some, equal = np.sort(left[tied]), np.ones(len(at), dtype=bool)
            equal[some] = agree(data, at[some], at[model[some]], size)
            tied &= ~np.logical_and.reduceat(equal[left], begins)[group]
        left, place, first = left[tied], place[tied], first[tied]
    used = np.zeros(len(at), dtype=np.int64)
    used[rank] = 1
    return (np.cumsum(used) - 1)[rank]


def texts_of(column: pa.Array, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(rows, bytes, offsets) of the chosen texts, about a megabyte at a time."""
    for begin, end, data, offsets in pieces(column.take(pa.array(rows)), PIECE):
        yield rows[begin:end], data, offsets


def cover_samples(data: np.ndarray, offsets: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, position in the data) of the sampled strings that fit their text."""
    size = span - PERIOD + 1
    room = np.maximum(np.diff(offsets) - size + 1, 0)
    whole = -(-room // PERIOD) * len(COVER)
    text = np.repeat(np.arange(len(room)), whole)
    i = np.arange(len(text)) - np.repeat(np.cumsum(whole) - whole, whole)
    at = i // len(COVER) * PERIOD + COVER[i % len(COVER)]
    fits = at < room[text]
    return text[fits], offsets[text[fits]] + at[fits]


def possible_starts(data: np.ndarray, offsets: np.ndarray, repeated: np.ndarray, span: int) -> np.ndarray:
    """Positions of the strings of ``span`` bytes that hold a repeated sample."""
    edge = np.zeros(len(data) + 1, dtype=np.int32)
    text = np.searchsorted(offsets, repeated, side="right") - 1
    first = np.maximum(repeated - PERIOD + 1, offsets[text])
    end = np.minimum(repeated + 1, offsets[text + 1] - span + 1)
    fits = end > first
    np.add.at(edge, first[fits], 1)
    np.add.at(edge, end[fits], -1)
    return np.flatnonzero(np.cumsum(edge[:-1]) > 0)


def anchors(starts: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For each start the smallest hash of a sample-sized string among its first
    ``PERIOD`` positions: equal strings have equal anchors, and neighbours mostly
    share theirs, so that runs of them can travel as one text."""
    padded, low = np.append(hashes, np.repeat(hashes[-1:], PERIOD)), np.empty_like(hashes)
    for i in range(0, len(hashes), BLOCK):
        part, width = padded[i : i + BLOCK + PERIOD], 1
        while width * 2 <= PERIOD:
            part, width = np.minimum(part[:-width], part[width:]), width * 2
        rest = PERIOD - width
        low[i : i + BLOCK] = np.minimum(part[:-rest], part[rest:])[: len(hashes) - i][:BLOCK]
    return low[starts]


def by_bucket(buckets: int, bucket: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row per bucket with the columns' values as bytes, in their order."""
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    some = np.flatnonzero(np.diff(cuts))
    packed = [[x[order[cuts[b] : cuts[b + 1]]].tobytes() for b in some] for x in columns.values()]
    return pa.RecordBatch.from_arrays(
        [pa.array(some.astype(np.int32)), *(pa.array(p, pa.binary()) for p in packed)], names=["bucket", *columns]
    )


def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[dict]]]:
    """All rows of each bucket in this task."""
    held: dict[int, list] = {}
    for batch in batches:
        for row in batch.to_pylist():
            held.setdefault(row["bucket"], []).append(row)
    while held:
        yield held.popitem()


def by_node(node: np.ndarray, value: np.ndarray, name: str) -> pa.RecordBatch:
    order = np.argsort(node, kind="stable")
    node, value = node[order], value[order]
    cuts = np.flatnonzero(np.diff(node, prepend=node[0] - 1 if len(node) else 0))
    values = [v.tobytes() for v in np.split(value, cuts[1:])] if len(node) else []
    return pa.RecordBatch.from_arrays([pa.array(node[cuts]), pa.array(values, pa.binary())], names=["node", name])


def repeated_samples(texts: DataFrame, buckets: int, span: int) -> DataFrame:
    """(node, samples): 32 bits of each sampled string that occurs again. The
    few that only look repeated cost work later, not correctness."""

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = batch["node"].to_numpy()
            owner, keys = [], []
            for rows, data, offsets in texts_of(batch["text"], np.sort(np.unique(nodes, return_index=True)[1])):
                text, at = cover_samples(data, offsets, span)
                owner.append(rows[text].astype(np.uint16 if len(nodes) <= 65536 else np.uint32))
                keys.append(sample_hashes(data, at, span - PERIOD + 1))
            if owner:
                key = np.concatenate(keys)
                out = by_bucket(buckets, (key % U(buckets)).astype(np.int32), {"owner": np.concatenate(owner), "key": (key >> U(32)).astype(np.uint32)})
                used = [np.unique(np.frombuffer(o.as_py(), owner[0].dtype)) for o in out["owner"]]
                names = pa.array([nodes[u].tobytes() for u in used], pa.binary())
                short = [np.searchsorted(u, np.frombuffer(o.as_py(), owner[0].dtype)).astype(np.uint16 if len(u) <= 65536 else np.uint32) for u, o in zip(used, out["owner"])]
                yield pa.RecordBatch.from_arrays([out["bucket"], names, pa.array([s.tobytes() for s in short], pa.binary()), out["key"]], names=["bucket", "nodes", "owner", "key"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.uint32))]
        for _, rows in gathered(batches):
            node, key, source = [], [], []
            for i, row in enumerate(rows):
                names = np.frombuffer(row["nodes"], np.int64)
                node.append(names[np.frombuffer(row["owner"], np.uint16 if len(names) <= 65536 else np.uint32)])
                key.append(np.frombuffer(row["key"], np.uint32))
                source.append(np.full(len(key[-1]), i))
            node, key, source = map(np.concatenate, (node, key, source))
            order = np.argsort(key, kind="stable")
            same = key[order][1:] == key[order][:-1]
            again = np.zeros(len(key), dtype=bool)
            again[order[1:][same]] = again[order[:-1][same]] = True
            node, key, source = node[again], key[again], source[again]
            # A copied text comes from several tasks; one of them speaks for it.
            names, place = np.unique(node, return_inverse=True)
            speaks = np.full(len(names), len(rows))
            np.minimum.at(speaks, place, source)
            mine = source == speaks[place]
            node, key = node[mine], key[mine]
            keys, place, count = np.unique(key, return_inverse=True, return_counts=True)
            found.append((node[count[place] > 1], key[count[place] > 1]))
        yield by_node(np.concatenate([n for n, _ in found]), np.concatenate([k for _, k in found]), "samples")

    blocks = texts.select("node", "text").mapInArrow(tidy(sample), "bucket int, nodes binary, owner binary, key binary")
    return blocks.repartition(buckets, "bucket").mapInArrow(tidy(meet), "node long, samples binary")


def strings_of(rows: list[dict], span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(node, start, rank) of every string in a bucket's text runs, by document,
    text and start."""
    column = lambda name, kind: np.concatenate([np.frombuffer(row[name], kind) for row in rows])
    length, data = column("length", np.uint32).astype(np.int64), column("texts", np.uint8)
    node, start = column("nodes", np.int64), column("start", np.uint32)
    order = np.lexsort((start, node, column("docs", np.int64)))
    each = length[order] - span + 1
    run = np.repeat(order, each)
    within = np.arange(len(run)) - np.repeat(np.cumsum(each) - each, each)
    rank = string_ranks(data, (np.cumsum(length) - length)[run] + within, span)
    return node[run], start[run] + within.astype(np.uint32), rank


def later_strings(texts: DataFrame, buckets: int, span: int) -> DataFrame:
    """(node, starts): where each text has a string that starts earlier as well.

    ``texts``: doc_id, node, text, samples. Strings that repeat within a batch
    are settled there, so a passage found everywhere is sent on once per batch.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, docs = batch["node"].to_numpy(), batch["doc_id"].to_numpy()
            own = np.unique(nodes, return_index=True)[1]
            own = own[np.lexsort((nodes[own], docs[own]))]
            found = []
            for rows, data, offsets in texts_of(batch["text"], own):
                known = np.concatenate([np.frombuffer(s, np.uint32) for r in rows for s in batch["samples"][int(r)].as_py()])
                _, at = cover_samples(data, offsets, span)
                sampled = (sample_hashes(data, at, span - PERIOD + 1) >> U(32)).astype(np.uint32)
                starts = possible_starts(data, offsets, at[np.isin(sampled, known)], span)
                if len(starts):
                    short, full = string_hashes(data, [span - PERIOD + 1, span])
                    found.append((rows, data, offsets, starts, anchors(starts, short), full[starts]))
            keys = np.concatenate([f[-1] for f in found] or [np.zeros(0, U)])
            head, first = earliest(keys), np.ones(len(keys), dtype=bool)
            if found:
                # Equal hashes only suggest equal strings; their bytes decide.
                data = np.concatenate([f[1] for f in found])
                at = np.concatenate([f[3] + base for f, base in zip(found, np.cumsum([0, *(len(f[1]) for f in found)]))])
                again = np.flatnonzero(head != np.arange(len(keys)))
                first[again] = ~agree(data, at[again], at[head[again]], span)
            late, done = [(np.zeros(0, np.int64), np.zeros(0, np.uint32))], 0
            for rows, data, offsets, starts, anchor, _ in found:
                new = first[done : done + len(starts)]
                done += len(starts)
                text = np.searchsorted(offsets, starts[~new], side="right") - 1
                late.append((nodes[rows[text]], (starts[~new] - offsets[text]).astype(np.uint32)))
                starts, anchor = starts[new], anchor[new]
                turn = np.ones(len(starts), dtype=bool)
                turn[1:] = (np.diff(starts) != 1) | (anchor[1:] != anchor[:-1])
                begin, anchor, length = starts[turn], anchor[turn], np.diff(np.append(np.flatnonzero(turn), len(starts)))
                text = np.searchsorted(offsets, begin, side="right") - 1
                order = np.argsort(anchor % U(buckets), kind="stable")
                begin, length, bucket, text = begin[order], length[order] + span - 1, (anchor[order] % U(buckets)).astype(np.int32), text[order]
                cuts = np.append(np.flatnonzero(np.diff(bucket, prepend=-1)), len(bucket))
                ends = np.concatenate(([0], np.cumsum(length)))
                strings = data[np.repeat(begin - ends[:-1], length) + np.arange(ends[-1])]
                packed = {
                    "nodes": nodes[rows[text]], "docs": docs[rows[text]], "start": (begin - offsets[text]).astype(np.uint32), "length": length.astype(np.uint32),
                }
                columns = [pa.array([x[i:j].tobytes() for i, j in zip(cuts[:-1], cuts[1:])], pa.binary()) for x in packed.values()]
                texts = pa.array([strings[ends[i] : ends[j]].tobytes() for i, j in zip(cuts[:-1], cuts[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(bucket[cuts[:-1]]), pa.nulls(len(texts), pa.int64()), *columns, texts], names=PARTS)
            done = by_node(np.concatenate([n for n, _ in late]), np.concatenate([x for _, x in late]), "start")
            none = pa.nulls(len(done), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(done), -1, np.int32)), done["node"], none, none, done["start"], none, none], names=PARTS
            )

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        late = [(np.zeros(0, np.int64), np.zeros(0, np.uint32))]
        for bucket, rows in gathered(batches):
            if bucket < 0:
                for i in range(0, len(rows), 10_000):
                    part = rows[i : i + 10_000]
                    yield pa.RecordBatch.from_arrays([pa.array([r["node"] for r in part]), pa.array([r["start"] for r in part], pa.binary())], names=["node", "starts"])
                continue
            node, start, rank = strings_of(rows, span)
            # Of equal strings the earliest is written last and remains.
            head = np.empty(len(rank), dtype=np.int64)
            head[rank[::-1]] = np.arange(len(rank))[::-1]
            head = head[rank]
            later = (node != node[head]) | (start != start[head])
            late.append((node[later], start[later]))
        yield by_node(np.concatenate([n for n, _ in late]), np.concatenate([s for _, s in late]), "starts")

    blocks = texts.mapInArrow(tidy(spread), "bucket int, node long, nodes binary, docs binary, start binary, length binary, texts binary")
    salted = F.when(F.col("bucket") < 0, F.pmod("node", F.lit(buckets))).otherwise(F.col("bucket"))
    return blocks.repartition(buckets, salted).mapInArrow(tidy(meet), "node long, starts binary")


PARTS = ["bucket", "node", "nodes", "docs", "start", "length", "texts"]


def cut_texts(texts: DataFrame, span: int, keep_text: bool) -> DataFrame:
    """(node, n_removed, n_spans, kept_sha256, kept) of texts with the starts of
    later strings."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, spans, digests, kept = [], [], [], []
            for text, starts in zip(batch["text"], batch["starts"]):
                data = np.frombuffer(text.as_py().encode(), np.uint8)
                edge = np.zeros(len(data) + 1, dtype=np.int32)
                for part in starts.as_py():
                    at = np.frombuffer(part, np.uint32).astype(np.int64)
                    np.add.at(edge, at, 1)
                    np.add.at(edge, at + span, -1)
                gone = np.cumsum(edge[:-1]) > 0
                removed.append(int(gone.sum()))
                spans.append(int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()))
                rest = data[~gone].tobytes()
                digests.append(hashlib.sha256(rest).hexdigest())
                kept.append(rest.decode("utf-8", "ignore") if keep_text else None)
            yield pa.RecordBatch.from_arrays(
                [batch["node"], pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(digests, pa.string()), pa.array(kept, pa.string())],
                names=["node", "n_removed", "n_spans", "kept_sha256", "kept"],
            )

    return texts.select("node", "text", "starts").mapInArrow(tidy(cut), "node long, n_removed long, n_spans long, kept_sha256 string, kept string")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", span: int = SPAN, keep_text: bool = True) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256[, kept, text_hash]) of every document.

    Every byte of the UTF-8 text goes that lies in a string of ``span`` bytes
    which also starts earlier: in a document with a smaller id, or before in the
    same one. Different texts under one id follow an arbitrary fixed order; rows
    with equal id and text are one document and get the same result. Null texts
    count as empty, null ids come first. ``kept`` is the remaining text without
    characters that a cut has split, null where nothing was removed.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    least = -(2**63)
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(least)).alias("doc_id"), text.alias("text"))
    rows = rows.withColumn("node", F.xxhash64("text"))
    known = settle(rows.select("doc_id", "node", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2(F.col("text").cast("binary"), 256).alias("sha")), "documents")
    total = known.agg(F.sum("n_bytes")).first()[0] or 0
    buckets = max(64, total * len(COVER) // PERIOD // BUCKET)
    first = known.groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    long = rows.filter(F.octet_length("text") >= span)

    samples = settle(repeated_samples(long, buckets, span), "samples")
    samples = samples.groupBy("node").agg(F.collect_list("samples").alias("samples")).join(first, "node")
    late = settle(later_strings(long.join(samples, ["node", "doc_id"]).select("doc_id", "node", "text", "samples"), buckets * FINER, span), "late")
    starts = late.groupBy("node").agg(F.collect_list("starts").alias("starts")).join(first, "node")
    # Of equal rows one is enough; their texts are the same.
    cut = settle(cut_texts(long.join(starts, ["node", "doc_id"]), span, keep_text), "cut").dropDuplicates(["node"])

    copy = (F.col("doc_id") > F.col("first")) & (F.col("n_bytes") >= span)
    found = known.join(first.withColumnRenamed("doc_id", "first"), "node").join(cut, "node", "left")
    columns = {
        "n_removed": F.when(copy, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))),
        "n_spans": F.when(copy, 1).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long"),
        "kept_sha256": F.when(copy, F.sha2(F.lit(b""), 256)).otherwise(F.coalesce("kept_sha256", "sha")),
    }
    if keep_text:
        columns |= {"kept": F.when(copy, "").otherwise(F.col("kept")), "text_hash": F.col("node")}
    doc_id = F.when(F.col("doc_id") != least, F.col("doc_id")).alias("doc_id")
    return found.select(doc_id, "n_bytes", *(c.alias(n) for n, c in columns.items()))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", span: int = SPAN) -> DataFrame:
    """``docs`` with repeated passages cut out of their texts. Documents of which
    nothing is left go; characters that a cut splits go with it."""
    cut = remove_repeats(docs, id_col, text_col, span).filter("n_removed > 0")
    cut = cut.select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"), "n_removed", "n_bytes", F.col("kept").alias("__kept")).distinct()
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(id_col).cast("long").alias("id"), F.xxhash64(F.coalesce(F.col(text_col).cast("string"), F.lit(""))).alias("hash"))
    both = rows.join(cut, F.col("id").eqNullSafe(F.col("__id")) & (F.col("hash") == F.col("__hash")), "left")
    left = both.filter(F.col("__kept").isNull() | (F.col("__kept") != ""))
    text = F.coalesce("__kept", F.col("row")[text_col])
    return left.select(*(text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns))
