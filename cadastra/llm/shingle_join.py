"""Groups of near-duplicate texts by the share of word shingles they have in common.

A text is the set of its five-word shingles.  Similar sets always share one of the
rarest quarter of their shingles, so sets meet in blocks, one for each such shingle.
Each set that is in large blocks is first compared with a few others of one of them, which joins
most sets of a large group.  Then, in every block with sets that aren't joined yet, a signature tree holds a bitmap, the range of sizes and the groups of the sets
below each of its nodes.  Traversing the tree against itself drops every pair of nodes
whose bitmaps overlap too little, whose sizes differ too much, or that are linked
already.  Large blocks are dealt out in pieces with a tree each, and pairs of pieces are traversed apart from each
other, unless the roots already rule out any link.  Of what remains, a few pairs for each two groups are compared exactly.  Groups that link
become one; if any two stay apart, more of their pairs follow, until all have been compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastra.llm.packed import by_shard, pack, unpack
from cadastra.llm.words import chain, mix, slices, split, whole_runs
from cadastra.operators.components import connected_components
from cadastra.session import materialize

SHINGLE = 5
#: Link sets when 100 times their overlap is at least this many times their union.
PERCENT = 75
#: Bits of a signature, and children of a tree node.
BITS, CHILDREN = 16384, 4
#: Bits of the short signature by which two single sets are compared first.
SHORT = 2048
#: Counters for how common shingles are.
COUNTERS = 1 << 20
#: Blocks of more sets are large, and the sets of such a block that each of its sets is first compared with.
LARGE, HUBS = 8, 4
#: Pairs of each group's sets that are compared first, and how many times more in each further round.
TRIED, MORE = 2, 16
#: Sets of a block that one group of rows holds; larger blocks are dealt out over several.
PIECE = 4096
#: Bytes of a shingle's hash that are compared.
WIDTH = 5
#: Steps between the sizes of similar sets, at most: 12 * log2(100 / PERCENT), rounded up.
APART = 5


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The different shingles of each text, ascending, and the texts' bounds in them."""
    words = split(texts, lower=True)
    hashes, first = words.hashes(), words.first
    runs = whole_runs(first, SHINGLE)
    row, keys = words.text[runs], chain(hashes, SHINGLE)[runs]
    for size in range(1, SHINGLE):  # shorter texts are one shingle
        short = np.flatnonzero(np.diff(first) == size)
        row = np.append(row, short)
        keys = np.append(keys, chain(hashes, size)[first[short]] + np.uint64(size))
    order = np.lexsort((keys, row))
    row, keys = row[order], keys[order]
    new = np.append(True, (keys[1:] != keys[:-1]) | (row[1:] != row[:-1]))[:len(keys)]
    return keys[new], np.searchsorted(row[new], np.arange(len(texts) + 1))


def _add_counts(group: pa.Table) -> pa.Table:
    total = np.sum([unpack(x.as_py(), np.uint64)[1] for x in group["packed"]], axis=0, dtype=np.uint64)
    return pa.table({"slot": group["slot"][:1], "packed": pa.array([pack(np.arange(len(total), dtype=np.uint64), total)])})


def common_shingles(counted: DataFrame) -> np.ndarray:
    """How many shingles of the corpus fall on each counter, from the tasks' own counts; a fixed number of counters."""
    rows = counted.groupBy("slot").applyInArrow(_add_counts, "slot int, packed binary").collect()
    total = np.zeros((64, COUNTERS // 64), np.uint64)
    for row in rows:
        total[row["slot"]] = unpack(row["packed"], np.uint64)[1]
    return total.ravel()


def set_hashes(keys: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A hash of each text's set, the same for equal sets."""
    size = np.diff(bounds)
    full = np.flatnonzero(size)
    own = np.zeros(len(size), np.uint64)
    if len(full):
        own[full] = mix(np.add.reduceat(mix(keys), bounds[full]) + size[full].astype(np.uint64))
    return own


def to_bytes(keys: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Each text's set as a binary value."""
    data = np.ascontiguousarray(keys.view(np.uint8).reshape(-1, 8)[:, :WIDTH])
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [
        None, pa.py_buffer(np.ascontiguousarray(bounds * WIDTH, np.int64)), pa.py_buffer(data)]).cast(pa.binary())


def from_bytes(sets: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of sets made by ``to_bytes``, and the sets' bounds in them."""
    raw = np.frombuffer(b"".join(sets.to_pylist()), np.uint8).reshape(-1, WIDTH)
    keys = np.zeros((len(raw), 8), np.uint8)
    keys[:, :WIDTH] = raw
    sizes = pc.binary_length(sets).to_numpy() // WIDTH
    return keys.view(np.uint64).ravel(), np.append(0, np.cumsum(sizes, dtype=np.int64))


def signatures(keys: np.ndarray, bounds: np.ndarray, at_once: int = 512) -> list[bytes]:
    """The compressed bitmap of each text's set."""
    compressor, packed = zstandard.ZstdCompressor(level=1), []
    for k in range(0, len(bounds) - 1, at_once):
        own = bounds[k:k + at_once + 1]
        bits = np.zeros((len(own) - 1, BITS), bool)
        bits[np.repeat(np.arange(len(bits)), np.diff(own)), (keys[own[0]:own[-1]] >> np.uint64(40)).astype(np.int64) % BITS] = True
        packed += [compressor.compress(x) for x in np.packbits(bits, axis=1)]
    return packed


def rarest(keys: np.ndarray, bounds: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The rarest shingles of each set, their texts, and whether they lead their set.  Any two similar sets
    share a shingle that is among these for both and leads the one that isn't larger."""
    size = np.diff(bounds)
    row = np.repeat(np.arange(len(size)), size)
    order = np.lexsort((keys, common[(keys % np.uint64(COUNTERS)).astype(np.int64)], row))
    rank = np.arange(len(keys)) - bounds[row]
    kept = rank < (size - -(-PERCENT * size // 100) + 1)[row]
    leads = rank < (size - -(-2 * PERCENT * size // (100 + PERCENT)) + 1)[row]
    return keys[order[kept]], row[kept], leads[kept]


def size_steps(size: np.ndarray) -> np.ndarray:
    """Sizes on a scale of twelve steps to each doubling; those of similar sets are at most ``APART`` steps apart."""
    return np.minimum(12 * np.log2(np.maximum(size, 1)), 255).astype(np.uint8)


def with_partner(keys: np.ndarray, steps: np.ndarray, leads: np.ndarray) -> np.ndarray:
    """Whether each entry's shingle can be what its set shares with a similar one.  Entries are in the order of
    their shingles, then sizes, then leading ones first."""
    place, steps = np.arange(len(keys)), steps.astype(np.int64)
    after = np.append((keys[1:] == keys[:-1]) & (np.diff(steps) <= APART), False)[:len(keys)]
    before = np.append(-1, np.maximum.accumulate(np.where(leads, place, -1)))[:len(keys)]
    return (leads & after) | ((before >= 0) & (keys[before] == keys) & (steps - steps[before] <= APART))


def _find_shared(group: pa.Table) -> pa.Table:
    """The shingles that sets which can be similar have in common, and those sets.  Of shingles with the same sets, one stays."""
    keys, sets, steps, leads = (np.concatenate(x) for x in zip(
        *(unpack(x.as_py(), np.uint64, np.uint8, bool) for x in group["packed"])))
    order = np.lexsort((sets, ~leads, steps, keys))
    keys, sets, steps, leads = (x[order] for x in (keys, sets, steps, leads))
    new = np.append(True, (keys[1:] != keys[:-1]) | (sets[1:] != sets[:-1]))
    keys, sets, steps, leads = (x[new] for x in (keys, sets, steps, leads))
    shared = with_partner(keys, steps, leads)
    keys, sets = keys[shared], sets[shared]
    start = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    if len(start):
        many = np.diff(np.append(start, len(keys)))
        members = np.stack([np.bitwise_xor.reduceat(sets, start), np.bitwise_xor.reduceat(mix(sets), start), many.astype(np.uint64)])
        order = np.lexsort(members)
        again = np.append(False, (members[:, order[1:]] == members[:, order[:-1]]).all(axis=0))
        first = np.repeat(~again[np.argsort(order)], many)
        keys, sets = keys[first], sets[first]
    return pa.table({"shingle": keys.view(np.int64), "node": sets.view(np.int64)})


def _by_shingle(dealt: DataFrame, shards: int) -> DataFrame:
    """The shingles that sets have in common, found by a task for each shard: shards are of about the same size,
    but hashing their few numbers would give some tasks several of them and others none."""
    return dealt.repartitionById(shards, "shard").groupBy("shard").applyInArrow(_find_shared, "shingle bigint, node bigint")


def _different_blocks(shared: DataFrame) -> DataFrame:
    """One block of each set of members: near copies and shared passages have many shingles in common,
    and comparing their sets in one of those blocks is enough."""
    members = shared.groupBy("shingle").agg(
        F.bit_xor("node").alias("x"), F.bit_xor(F.xxhash64("node")).alias("y"), F.count("*").alias("many"))
    kept = materialize(members.groupBy("x", "y", "many").agg(F.min("shingle").alias("shingle")).select("shingle"))
    return shared.join(kept, "shingle")


def alike(level: dict[str, np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether sets below tree nodes ``a`` and ``b`` can be similar: their overlap is at most the bits that
    both bitmaps have, plus the shingles that share a bit with others of their set.  A megabyte of bitmaps is
    compared at once, which processors can cache."""
    overlap = np.minimum(level["spare"][a], level["spare"][b])
    at_once = (1 << 20) // (8 * level["bits"].shape[1])
    for k in range(0, len(a), at_once):
        part = slice(k, k + at_once)
        overlap[part] += np.bitwise_count(level["bits"][a[part]] & level["bits"][b[part]]).sum(axis=1, dtype=np.int64)
    return (100 + PERCENT) * overlap >= PERCENT * (level["low"][a] + level["low"][b])


def shortened(leaves: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Single sets with signatures of ``SHORT`` bits, each of which stands for several bits of the whole signature."""
    bits = np.bitwise_or.reduce(leaves["bits"].reshape(-1, BITS // SHORT, SHORT // 64), axis=1)
    return {"bits": bits, "low": leaves["low"], "spare": leaves["low"] - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)}


def build_tree(block: np.ndarray, size: np.ndarray, bits: np.ndarray, group: np.ndarray) -> list[dict[str, np.ndarray]]:
    """Levels of the signature trees of sorted blocks, leaves first.  A node has its first child's place,
    its children's number, the joint bitmap, least and greatest size and group, and most shingles without a bit of their own."""
    level = {"block": block, "bits": bits, "low": size, "high": size, "least": group, "most": group,
             "spare": size - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)}
    levels = [level]
    while True:
        block = level["block"]
        start = np.flatnonzero(np.append(True, block[1:] != block[:-1]))
        if len(start) == len(block):
            return levels
        place = np.arange(len(block)) - np.repeat(start, np.diff(np.append(start, len(block))))
        child = np.flatnonzero(place % CHILDREN == 0)
        level = {"block": block[child], "child": child, "children": np.diff(np.append(child, len(block))),
                 "bits": np.bitwise_or.reduceat(level["bits"], child, axis=0),
                 **{k: f.reduceat(level[k], child) for k, f in (("low", np.minimum), ("high", np.maximum), ("least", np.minimum),
                                                               ("most", np.maximum), ("spare", np.maximum))}}
        levels.append(level)


def traverse(levels: list[dict[str, np.ndarray]], across: bool = False, at_once: int = 200_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of leaves in different groups that can be similar, by traversing each tree against itself or,
    if asked for, the first of two trees against the second."""
    roots = np.arange(len(levels[-1]["block"]))
    waiting = [(len(levels) - 1, roots[:1], roots[1:]) if across else (len(levels) - 1, roots, roots)]
    short = shortened(levels[0])
    while waiting:
        depth, a, b = waiting.pop()
        if len(a) > at_once:
            waiting += [(depth, a[k:k + at_once], b[k:k + at_once]) for k in range(0, len(a), at_once)]
            continue
        own = levels[depth]
        linked = (own["least"][a] == own["most"][a]) & (own["least"][b] == own["most"][b]) & (own["least"][a] == own["least"][b])
        fitting = (100 * own["high"][a] >= PERCENT * own["low"][b]) & (100 * own["high"][b] >= PERCENT * own["low"][a])
        keep = np.flatnonzero(~linked & fitting)
        a, b = a[keep], b[keep]
        if not depth:  # most pairs are of single sets, and most of those differ in a short signature already
            keep = alike(short, a, b)
            a, b = a[keep], b[keep]
        keep = alike(own, a, b)
        a, b = a[keep], b[keep]
        if not depth:
            yield a[a != b], b[a != b]
            continue
        pairs = own["children"][a] * own["children"][b]
        source = np.repeat(np.arange(len(a)), pairs)
        place = np.arange(len(source)) - np.repeat(np.cumsum(pairs) - pairs, pairs)
        left = own["child"][a][source] + place // own["children"][b][source]
        right = own["child"][b][source] + place % own["children"][b][source]
        keep = (left <= right) | (a != b)[source]
        waiting.append((depth - 1, left[keep], right[keep]))


class Groups:
    """Groups of sets that grow as similar sets are found."""

    def __init__(self, keys: np.ndarray, bounds: np.ndarray, group: np.ndarray):
        self.bounds = bounds
        self.names, self.own = np.unique(group, return_inverse=True)
        self.root = np.arange(len(self.names))
        distinct, self.index = np.unique(keys, return_inverse=True)
        self.width = len(distinct)
        self.members = np.sort(np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)) * self.width + self.index)

    def similar(self, a: np.ndarray, b: np.ndarray, at_once: int = 1 << 21) -> np.ndarray:
        """Whether the sets ``a`` and ``b`` link."""
        size = np.diff(self.bounds)
        ends = np.cumsum(size[a])
        overlap, k = np.zeros(len(a), np.int64), 0
        while k < len(a):
            to = max(k + 1, int(np.searchsorted(ends, (ends[k - 1] if k else 0) + at_once)))
            many = size[a[k:to]]
            pair = np.repeat(np.arange(to - k), many)
            place = np.arange(len(pair)) - np.repeat(np.cumsum(many) - many, many) + self.bounds[a[k:to]][pair]
            wanted = b[k:to][pair] * self.width + self.index[place]
            at = np.minimum(np.searchsorted(self.members, wanted), len(self.members) - 1)
            overlap[k:to] = np.bincount(pair[self.members[at] == wanted], minlength=to - k)
            k = to
        return (100 + PERCENT) * overlap >= PERCENT * (size[a] + size[b])

    def merge(self, a: np.ndarray, b: np.ndarray) -> None:
        """Join the groups of those sets ``a`` and ``b`` that link.  Two groups are compared by few of their
        pairs first, then by ever more, until they are one or no pair is left."""
        take = 1
        while len(a):
            x, y = self.root[self.own[a]], self.root[self.own[b]]
            open_ = np.flatnonzero(x != y)
            a, b, x, y = a[open_], b[open_], x[open_], y[open_]
            both = np.minimum(x, y) * len(self.names) + np.maximum(x, y)
            order = np.argsort(both, kind="stable")
            a, b, both = a[order], b[order], both[order]
            now = np.arange(len(both)) - np.searchsorted(both, both) < take
            linked = np.flatnonzero(now)[self.similar(a[now], b[now])]
            for x, y in zip(self.own[a[linked]].tolist(), self.own[b[linked]].tolist()):
                x, y = self._find(x), self._find(y)
                self.root[max(x, y)] = min(x, y)
            while (self.root[self.root] != self.root).any():
                self.root = self.root[self.root]
            a, b, take = a[~now], b[~now], take * 4

    def _find(self, group: int) -> int:
        while self.root[group] != group:
            group = self.root[group]
        return group


def _join_groups(rows: pa.Table) -> pa.Table:
    """Links found by comparing each set with a few others of its block, as pairs of a set and the smallest
    one that it is linked to here."""
    rows = rows.sort_by([(c, "ascending") for c in ("shingle", "piece", "node")])
    shingle, piece = (rows[c].to_numpy() for c in ("shingle", "piece"))
    start = np.flatnonzero(np.append(True, (shingle[1:] != shingle[:-1]) | (piece[1:] != piece[:-1])))
    many = np.diff(np.append(start, len(shingle)))
    groups = Groups(*from_bytes(rows["shingles"]), rows["node"].to_numpy())
    for k in range(HUBS):
        groups.merge(np.arange(len(shingle)), np.repeat(start + many * (2 * k + 1) // (2 * HUBS), many))
    joined = np.flatnonzero(groups.root != np.arange(len(groups.root)))
    return pa.table({"a": groups.names[joined], "b": groups.names[groups.root[joined]]})


def joined(x: np.ndarray, y: np.ndarray, count: int) -> np.ndarray:
    """Of numbered groups, the smallest one that each hangs together with through the pairs of ``x`` and ``y``."""
    root = np.arange(count)
    while (apart := root[x] != root[y]).any():
        a, b = root[x[apart]], root[y[apart]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
    return root


def _fewest(pairs: dict[str, np.ndarray], take: int) -> dict[str, np.ndarray]:
    """For each group up to ``take`` of its pairs of sets, picked by a hash, and those that are needed for the same
    groups to hang together as through all pairs.  So their number grows with the groups, not with pairs of groups.
    ``more`` is true if there are others among the groups that hang together."""
    order = np.lexsort((pairs["b"], pairs["a"], mix(mix(pairs["a"].view(np.uint64)) + pairs["b"].view(np.uint64))))
    pairs = {k: v[order] for k, v in pairs.items()}
    rows = len(order)
    names, ends = np.unique(np.concatenate([pairs["x"], pairs["y"]]), return_inverse=True)
    x, y = ends[:rows], ends[rows:]
    again = np.append(False, (pairs["a"][1:] == pairs["a"][:-1]) & (pairs["b"][1:] == pairs["b"][:-1]))[:rows]
    new = np.flatnonzero(~again)
    ends = np.concatenate([x[new], y[new]])
    order = np.lexsort((np.tile(new, 2), ends))
    rank = np.empty(len(ends), np.int64)
    rank[order] = np.arange(len(ends)) - np.searchsorted(ends[order], ends[order])
    kept = np.zeros(rows, bool)
    kept[new] = rank.reshape(2, -1).min(axis=0) < take
    while True:
        root = joined(x[kept], y[kept], len(names))
        apart = np.flatnonzero(root[x] != root[y])
        if not len(apart):
            break
        first = np.unique(np.concatenate([root[x[apart]], root[y[apart]]]), return_index=True)[1]
        kept[apart[first % len(apart)]] = True
    more = np.zeros(len(names), bool)
    more[root[x[pairs["more"] | ~(kept | again)]]] = True
    pairs["more"] = more[root[x]]
    return {k: v[kept] for k, v in pairs.items()}


def _bitmaps(packed: pa.ChunkedArray) -> np.ndarray:
    expand = zstandard.ZstdDecompressor().decompress
    return np.frombuffer(b"".join(map(expand, packed.to_pylist())), np.uint64).reshape(-1, BITS // 64)


def _grow(group: pa.Table, blocks: list[str]) -> tuple[pa.Table, list[dict[str, np.ndarray]]]:
    """The sets in the order of their trees' leaves, and the levels of the trees, one for each block."""
    group = group.sort_by([(c, "ascending") for c in (*blocks, "component", "n", "node")])
    keys = [group[c].to_numpy() for c in blocks]
    new = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    return group, build_tree(np.append(0, np.cumsum(new)), group["n"].to_numpy(), _bitmaps(group["bits"]), group["component"].to_numpy())


ROOT = {"low": "bigint", "high": "bigint", "least": "bigint", "most": "bigint", "spare": "bigint"}


def _find_root(group: pa.Table) -> pa.Table:
    """The root of the signature tree of one piece of a block."""
    root = _grow(group, ["shingle"])[1][-1]
    return pa.table({"shingle": group["shingle"][:1], "piece": group["piece"][:1], **{k: root[k] for k in ROOT},
                     "bits": pa.array([zstandard.compress(root["bits"][0].tobytes(), 1)], pa.binary())})


def _can_link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs of pieces whose roots' bitmaps allow a link."""
    for batch in batches:
        for row in range(0, batch.num_rows, 1024):
            part = batch.slice(row, 1024)
            both = {k: np.concatenate([part[f"{k}_{side}"].to_numpy() for side in "xy"]) for k in ("low", "spare")}
            both["bits"] = np.concatenate([_bitmaps(part[f"bits_{side}"]) for side in "xy"])
            keep = alike(both, np.arange(part.num_rows), np.arange(part.num_rows) + part.num_rows)
            yield part.select(["shingle", "piece_x", "piece_y"]).filter(pa.array(keep))


def _in_pieces(blocks: DataFrame, nodes: DataFrame) -> DataFrame:
    """The sets of large blocks once for each pair of pieces that they are compared in.  ``part`` names the pair and
    ``side`` the piece.  A group of sets stays together, or fills pieces of its own, so that most pairs are linked already."""
    many = materialize(blocks.groupBy("shingle", "component").agg(F.count("*").alias("own")))
    alone = F.xxhash64("component", F.expr(f"pmod(xxhash64(node), 1 + own div {PIECE})"))
    pooled = F.expr(f"pmod(xxhash64(component), 1 + many div {PIECE})")
    pieces = materialize(blocks.join(many, ["shingle", "component"]).select(
        "shingle", "node", "component", F.when(F.col("own") > PIECE // 4, alone).otherwise(pooled).alias("piece")))
    roots = materialize(pieces.join(nodes, "node").groupBy("shingle", "piece").applyInArrow(
        _find_root, "shingle bigint, piece bigint, " + ", ".join(f"{k} {v}" for k, v in ROOT.items()) + ", bits binary"))
    x, y = (roots.withColumnsRenamed({k: f"{k}_{side}" for k in ("piece", *ROOT, "bits")}) for side in "xy")
    pairs = materialize(x.join(y, "shingle").where(
        f"piece_x <= piece_y and least(least_x, least_y) < greatest(most_x, most_y) "
        f"and 100 * high_x >= {PERCENT} * low_y and 100 * high_y >= {PERCENT} * low_x")
        .mapInArrow(_can_link, "shingle bigint, piece_x bigint, piece_y bigint"))
    part = F.xxhash64("shingle", "piece_x", "piece_y").alias("part")
    left = pairs.select("shingle", F.col("piece_x").alias("piece"), part, F.lit(0).alias("side"))
    right = pairs.where("piece_x < piece_y").select("shingle", F.col("piece_y").alias("piece"), part, F.lit(1).alias("side"))
    return pieces.join(left.unionAll(right), ["shingle", "piece"]).select("part", "side", "shingle", "node", "component")


def _candidates(take: int) -> Callable[[pa.Table], pa.Table]:
    """Finds pairs of sets that can be similar, meet in a block and aren't in one component yet."""

    def find(group: pa.Table) -> pa.Table:
        group, levels = _grow(group, ["side", "shingle"])
        node, component = (group[c].to_numpy() for c in ("node", "component"))
        across = bool(group["side"][-1].as_py())
        pairs = {**{k: np.zeros(0, np.int64) for k in "abxy"}, "more": np.zeros(0, bool)}
        for a, b in traverse(levels, across):
            new = {"a": np.minimum(node[a], node[b]), "b": np.maximum(node[a], node[b]),
                   "x": np.minimum(component[a], component[b]), "y": np.maximum(component[a], component[b]),
                   "more": np.zeros(len(a), bool)}
            pairs = _fewest({k: np.concatenate([v, new[k]]) for k, v in pairs.items()}, take)
        return pa.table({k: pairs[k] for k in ("a", "b", "more")})

    return find


def _with_shingles(nodes: DataFrame, documents: DataFrame, encode: Callable[[np.ndarray, np.ndarray], pa.Array], kind: str) -> DataFrame:
    """``nodes`` with the shingles of each set, from the document that it names as having it."""
    slot = F.pmod(F.xxhash64("key"), F.lit(1 << 24))
    marks = nodes.select(slot.alias("slot")).groupBy(F.expr("slot div 32768").alias("at")).agg(
        F.expr("bitmap_construct_agg(slot % 32768)").alias("bits")).collect()
    flags = np.zeros((512, 4096), np.uint8)
    for row in marks:
        flags[row["at"]] = np.frombuffer(row["bits"], np.uint8)
    flags = documents.sparkSession.sparkContext.broadcast(np.packbits(np.unpackbits(flags.ravel(), bitorder="little")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.unpackbits(flags.value).astype(bool)
        for batch in batches:
            own = batch.filter(pa.array(known[batch.column(2).to_numpy()]))
            for row, texts in slices(own.column(1)):
                yield pa.RecordBatch.from_arrays([own.column(0).slice(row, len(texts)), encode(*shingles(texts))], ["key", "shingles"])

    key = documents.schema["key"].dataType.simpleString()
    return documents.select("key", "text", slot.alias("slot")).mapInArrow(cut, f"key {key}, shingles {kind}").join(nodes, "key").drop("key")


def _as_lists(keys: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(keys.view(np.int64)))


def _verified(pairs: DataFrame, nodes: DataFrame, documents: DataFrame) -> DataFrame:
    """The pairs whose sets are similar.  Only texts that occur in pairs are cut into shingles again."""
    wanted = materialize(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes.select("node", "key"), "node"))
    sets = materialize(_with_shingles(wanted, documents, _as_lists, "array<bigint>"))
    both = pairs.join(sets.withColumnsRenamed({"node": "a", "shingles": "x"}), "a").join(
        sets.withColumnsRenamed({"node": "b", "shingles": "y"}), "b")
    overlap = F.size(F.array_intersect("x", "y"))
    return materialize(both.where((100 + PERCENT) * overlap >= PERCENT * (F.size("x") + F.size("y"))).select("a", "b"))


def _spread(links: DataFrame) -> DataFrame:
    """Give each linked set the smallest set within three links: enough to see that most sets of a
    large group belong together."""
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("component"))
    for _ in range(2):
        known = near.withColumnRenamed("a", "b")
        near = both.join(known, "b").groupBy("a").agg(F.min("component").alias("component"))
    return near.withColumnRenamed("a", "node")


def link_texts(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's number of shingles and its group: the smallest key among all documents that
    it is linked to, directly or through others.

    Two documents are linked when their shingles' overlap is at least three quarters of their union.
    Words stand between ASCII white space, with A-Z in lower case.  A text of fewer than five words is one
    shingle; a text without words, or a null one, has none and is linked to nothing.  Rows must have
    different keys.  An empty table gives an empty one.
    """
    spark = documents.sparkSession
    documents = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    bits = (int(spark.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length()
    kind = documents.schema["key"].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each text, and at the end the counts of all shingles in numbered slots."""
        total, names, first = np.zeros(COUNTERS, np.uint64), ["key", "node", "n", "bits", "slot", "packed"], None
        for batch in batches:
            first = batch.column(0)
            for row, texts in slices(batch.column(1)):
                keys, bounds = shingles(texts)
                total += np.bincount((keys % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS).astype(np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [first.slice(row, len(texts)), pa.array(set_hashes(keys, bounds).view(np.int64)), pa.array(np.diff(bounds)),
                     pa.array(signatures(keys, bounds), pa.binary()), pa.nulls(len(texts), pa.int32()), pa.nulls(len(texts), pa.binary())], names)
        if first is not None:
            packed = [pack(np.arange(len(part), dtype=np.uint64), part) for part in np.split(total, 64)]
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(64, first.type), *(pa.nulls(64, t) for t in (pa.int64(), pa.int64(), pa.binary())),
                 pa.array(range(64), pa.int32()), pa.array(packed, pa.binary())], names)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.uint8), np.zeros(0, bool))]
            for _, texts in slices(batch.column(0)):
                keys, bounds = shingles(texts)
                rare, row, leads = rarest(keys, bounds, common.value)
                found.append((rare, set_hashes(keys, bounds)[row], size_steps(np.diff(bounds))[row], leads))
            rare, *columns = (np.concatenate(x) for x in zip(*found))
            order = np.argsort(rare)
            rare, *columns = (x[order] for x in (rare, *columns))
            parts = [(k, pack(rare[own], *(x[own] for x in columns))) for k, own in by_shard(rare, bits)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([k for k, _ in parts], pa.int32()), pa.array([p for _, p in parts], pa.binary())], ["shard", "packed"])

    described = materialize(documents.mapInArrow(describe, f"key {kind}, node bigint, n bigint, bits binary, slot int, packed binary"))
    rows = described.where("slot is null").drop("slot", "packed")
    common = spark.sparkContext.broadcast(common_shingles(described.where("slot is not null").select("slot", "packed")))
    shared = materialize(_by_shingle(documents.select("text").mapInArrow(deal, "shard int, packed binary"), 1 << bits))
    shared = materialize(_different_blocks(shared))
    nodes = materialize(rows.where("n > 0").join(shared.select("node").distinct(), "node", "left_semi").groupBy("node").agg(
        F.min("key").alias("key"), F.first("n").alias("n"), F.first("bits").alias("bits")))
    parts = F.pmod(F.xxhash64("shingle"), F.lit(4 << bits)).cast("bigint").alias("part")

    large = materialize(shared.groupBy("shingle").agg(F.count("*").alias("many")).where(F.col("many") > LARGE))
    piece = F.expr(f"pmod(xxhash64(node), 1 + many div {PIECE})")
    places = shared.join(large, "shingle").groupBy("node").agg(F.min(F.struct("shingle", piece.alias("piece"))).alias("place"))
    wanted = materialize(places.join(nodes.select("node", "key"), "node"))
    near = materialize(_with_shingles(wanted, documents, to_bytes, "binary").select("node", "shingles", "place.*")
                       .withColumn("part", F.pmod(F.xxhash64("shingle", "piece"), F.lit(4 << bits)))
                       .groupBy("part").applyInArrow(_join_groups, "a bigint, b bigint"))
    links, groups, take, apart = near, _spread(near), TRIED, None
    while True:
        named = materialize(shared.join(groups, "node", "left").select("shingle", "node", F.coalesce("component", "node").alias("component")))
        if apart is not None:  # of all other groups, every pair has been compared
            named = materialize(named.join(apart, "component", "left_semi"))
        open_ = materialize(named.groupBy("shingle").agg(F.min("component").alias("a"), F.max("component").alias("b"), F.count("*").alias("many"))
                            .where("a != b").select("shingle", "many"))
        own = named.join(open_.where(F.col("many") <= PIECE), "shingle").select(parts, F.lit(0).alias("side"), "shingle", "node", "component")
        big = open_.where(F.col("many") > PIECE)
        if not big.isEmpty():
            own = own.unionAll(_in_pieces(named.join(big, "shingle"), nodes))
        pairs = materialize(
            own.join(nodes.drop("key"), "node").select("part", "side", "shingle", "node", "n", "component", "bits")
            .groupBy("part").applyInArrow(_candidates(take), "a bigint, b bigint, more boolean")
            .groupBy("a", "b").agg(F.max("more").alias("more")))
        links = links.unionAll(_verified(pairs.select("a", "b"), nodes, documents))
        groups = materialize(connected_components(links))
        left = pairs.where("more")
        for end in "ab":
            left = (left.join(groups.select(F.col("node").alias(end), "component"), end, "left")
                    .withColumn(f"of_{end}", F.coalesce("component", end)).drop("component"))
        apart = materialize(left.where("of_a != of_b").select(F.explode(F.array("of_a", "of_b")).alias("component")).distinct())
        if apart.isEmpty():
            break
        take *= MORE
    members = materialize(rows.join(groups, "node", "left").select(
        "key", "n", F.when(F.col("n") > 0, F.coalesce("component", "node")).alias("component")))
    firsts = materialize(members.where("component is not null").groupBy("component").agg(F.min("key").alias("first")))
    return members.join(firsts, "component", "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("first", "key").alias("component_id"))
