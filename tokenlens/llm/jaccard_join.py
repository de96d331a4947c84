"""Groups of documents whose word-shingle sets are alike, by an adaptive multi-match prefix join.

A document's shingles are put in one global order, those with rare words first. Two sets
with the wanted Jaccard similarity must share a token within their first few: a prefix of
`size - least overlap + 1` tokens. Lengthening both prefixes by l - 1 tokens forces l shared
ones, so a longer prefix costs more look-ups and leaves fewer pairs to verify. Each document
takes the length with the least estimated cost.

How it runs on Spark:

1. One pass counts word frequencies in a fixed number of slots; their table is small
   whatever the corpus size, and ranks the shingles.
2. One pass gives each document's set a hash and a size. Documents with equal sets become one
   node, so a group of copies of any size costs one row later on.
3. Each set is dealt into parts by the shingles' hashes, more parts than two linked sets can
   have differences. So linked sets agree in several parts, and how many is known from their
   sizes. Only pairs that agree in so many parts are tied. The connected components of these
   ties split the nodes into groups which no link can leave.
4. A passage that many short documents have in common can chain them into one group. So groups
   are split further: only sets that share one of their rarest shingles stay together.
5. The prefix join proper runs inside these groups on the whole sets. A large group is dealt
   out as pairs of blocks. Each task returns a spanning forest of the links it verified, so
   the output never grows with the number of pairs.
6. The connected components of the links are the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenlens.llm import words as w
from tokenlens.llm.components import connected_components
from tokenlens.sources.sinks import checkpointed

#: Word frequencies are counted in 2**SLOT_BITS slots.
SLOT_BITS = 20
#: Most bits of information that a word counts with.
RAREST = 40
#: Bits of a shingle's code that hold its rank.
RANK_BITS = 8
#: Nodes per block of a large group.
BLOCK_NODES = 2048
#: Parts for each difference that two linked sets may have.
PARTS_PER_DIFFERENCE = 1.15
#: Sets that agree in one part are compared pair by pair up to this number; more of them form a group.
LISTED = 32
#: Longest extension of a prefix, and the cost of verifying a pair in look-ups.
MOST_MATCHES = 4
VERIFY_COST = 20


def word_rarity(docs: DataFrame) -> np.ndarray:
    """Bits of information of the words in each slot, from their counts over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << SLOT_BITS, np.int64)
        for piece in w.pieces(batches):
            slots = (w.words(piece.column("text")).code >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
            seen += np.bincount(slots, minlength=len(seen))
        used = np.flatnonzero(seen)
        yield pa.record_batch({"slot": used.astype(np.int32), "n": seen[used]})

    counts = docs.select("text").mapInArrow(count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(1 << SLOT_BITS)
    total[counts.column("slot").to_numpy()] = counts.column("n").to_numpy()
    return np.clip(np.log2(max(total.sum(), 1) / np.maximum(total, 1)), 0, RAREST).astype(np.uint8)


def shingle_sets(texts: pa.Array, rarity: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(codes, offsets): each text's distinct shingles, rarest first, one text after the other.

    A text with fewer than `size` words has its whole word sequence as its only shingle.
    """
    found = w.words(texts)
    level = rarity[(found.code >> np.uint64(64 - SLOT_BITS)).astype(np.int64)].astype(np.uint64)
    grams, keep = w.ngrams(found.code, size), w.whole(found.offsets, size, len(found.code))
    rank = np.zeros(len(grams), np.uint64)
    for k in range(size):
        rank += level[k : k + len(grams)]
    # The rank comes first (0 for the rarest words), then the hash.
    top = (1 << RANK_BITS) - 1
    code = ((np.uint64(top) - rank * np.uint64(top) // np.uint64(size * RAREST)) << np.uint64(64 - RANK_BITS)) | (grams >> np.uint64(RANK_BITS))
    per_text = np.diff(found.offsets)
    counts = np.where(per_text >= size, per_text - size + 1, np.minimum(per_text, 1))
    offsets = np.concatenate([[0], np.cumsum(counts)])
    codes = np.empty(offsets[-1], np.uint64)
    long_text = np.repeat(per_text >= size, counts)
    codes[long_text] = code[keep]
    for n in range(1, size):
        at = np.flatnonzero(per_text == n)
        if len(at):
            codes[offsets[at]] = w.mix(w.ngrams(found.code, n)[found.offsets[at]] + np.uint64(n)) >> np.uint64(RANK_BITS)
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        codes[a:b].sort()
    first = np.ones(len(codes), bool)
    first[1:] = codes[1:] != codes[:-1]
    first[offsets[:-1][counts > 0]] = True
    return codes[first], np.concatenate([[0], np.cumsum(first)])[offsets]


def least_overlap(size: np.ndarray, percent: int) -> np.ndarray:
    """Tokens that a set of this size shares at least with any set linked to it."""
    return -(-size * percent // 100)


def set_table(docs: DataFrame, rarity: np.ndarray, size: int) -> DataFrame:
    """(doc_id, node, n_shingles): `node` stands for the set; an empty set has none."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in w.pieces(batches):
            codes, offsets = shingle_sets(piece.column("text"), rarity, size)
            sizes = np.diff(offsets)
            yield pa.record_batch(
                {
                    "doc_id": piece.column("doc_id").cast(pa.int64()),
                    "node": pa.array(w.signed(set_nodes(codes, offsets)), mask=sizes == 0),
                    "n_shingles": sizes.astype(np.int64),
                }
            )

    return docs.select("doc_id", "text").mapInArrow(describe, "doc_id long, node long, n_shingles long")


def set_nodes(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each whole set."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(w.mix(codes))])
    return w.mix(sums[offsets[1:]] - sums[offsets[:-1]] + np.diff(offsets).astype(np.uint64))


class Forest:
    """Disjoint sets of 0 .. n - 1."""

    def __init__(self, n: int):
        self.up = np.arange(n)

    def root(self, i: int) -> int:
        while self.up[i] != i:
            self.up[i] = i = self.up[self.up[i]]
        return int(i)

    def roots(self, of: np.ndarray) -> np.ndarray:
        up = self.up[of]
        while (up != (new := self.up[up])).any():
            up = new
        return up

    def tie(self, i: int, j: int) -> None:
        a, b = sorted((self.root(i), self.root(j)))
        self.up[b] = a


def _ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """start[0], start[0] + 1, ... for `length[0]` steps, then the same from start[1], and so on."""
    ends = np.cumsum(length)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + length, length)


def join_sets(codes: np.ndarray, offsets: np.ndarray, percent: int, side: np.ndarray | None = None) -> Forest:
    """Link the sets (each sorted, in global order) whose similarity reaches `percent`.

    With `side`, only sets of different sides are compared. Pairs already connected by
    earlier links aren't verified again.
    """
    n, sizes = len(offsets) - 1, np.diff(offsets)
    forest = Forest(n)
    token, df = np.unique(codes, return_inverse=True, return_counts=True)[1:]
    owner = np.repeat(np.arange(n), sizes)
    place = np.arange(len(codes)) - np.repeat(offsets[:-1], sizes)
    shortest = sizes - least_overlap(sizes, percent) + 1

    # Choose each set's number of required matches by the estimated cost of its prefix.
    reach = np.concatenate([[0], np.cumsum(df[token] - 1)])
    matches, best = np.ones(n, np.int64), np.full(n, np.inf)
    for l in range(1, MOST_MATCHES + 1):
        looked = reach[np.minimum(offsets[:-1] + shortest + l - 1, offsets[1:])] - reach[offsets[:-1]]
        cost = np.where(l <= np.maximum(sizes - shortest + 1, 1), looked + VERIFY_COST * looked / l**2, np.inf)
        matches, best = np.where(cost < best, l, matches), np.minimum(best, cost)

    listed = np.flatnonzero((place < np.repeat(shortest + matches - 1, sizes)) & (df[token] > 1))
    listed = listed[np.argsort(token[listed], kind="stable")]
    lists = np.searchsorted(token[listed], np.arange(len(df) + 1))
    posted = owner[listed]
    mine = np.zeros(len(df), bool)
    for i in np.unique(posted).tolist():
        tokens = token[offsets[i] : min(offsets[i] + shortest[i] + matches[i] - 1, offsets[i + 1])]
        others = posted[_ranges(lists[tokens], lists[tokens + 1] - lists[tokens])]
        others = others[others < i]
        if side is not None:
            others = others[side[others] != side[i]]
        shared = np.bincount(others, minlength=1)
        found = np.flatnonzero(shared)
        small, large = np.minimum(sizes[found], sizes[i]), np.maximum(sizes[found], sizes[i])
        found = found[(shared[found] >= np.minimum(matches[found], matches[i])) & (100 * small >= percent * large)]
        if not len(found):
            continue
        found = found[np.argsort(-shared[found], kind="stable")]
        mine[token[offsets[i] : offsets[i + 1]]] = True
        while len(found := found[forest.roots(found) != forest.root(i)]):
            tried, found = found[:32], found[32:]
            inside = mine[token[_ranges(offsets[tried], sizes[tried])]]
            common = np.add.reduceat(inside, np.cumsum(sizes[tried]) - sizes[tried], dtype=np.int64)
            for j in tried[100 * common >= percent * (sizes[tried] + sizes[i] - common)].tolist():
                forest.tie(i, j)
        mine[token[offsets[i] : offsets[i + 1]]] = False
    return forest


def set_parts(codes: np.ndarray, offsets: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(part, set, need): a code for each part of each set, twice: as the larger set of a pair and as the smaller.

    Sizes fall into classes so wide that linked sets are in the same class or in neighbouring
    ones. A pair is looked for in the class of its larger set, which gives the number of parts.
    `need` is twice the number of parts in which the set agrees with any set linked to it, plus one
    where it is the smaller one.
    """
    sizes = np.diff(offsets)
    ratio = 100 / percent
    own_class = np.floor(np.log(np.maximum(sizes, 1)) / math.log(ratio) + 1e-9).astype(np.int64)
    owner, mixed = np.repeat(np.arange(len(sizes)), sizes), w.mix(codes)
    for smaller in (0, 1):
        level = own_class + smaller
        largest = np.floor(ratio ** (level + 1) * (1 + 1e-9)).astype(np.int64)
        differences = 2 * largest * (100 - percent) // (100 + percent)
        count = np.where(sizes > 0, (PARTS_PER_DIFFERENCE * differences).astype(np.int64) + 1, 0)
        first = np.concatenate([[0], np.cumsum(count)])
        place = first[owner] + ((mixed >> np.uint64(20)) % count[owner].astype(np.uint64)).astype(np.int64)
        sums, filled = np.zeros(first[-1], np.uint64), np.zeros(first[-1], bool)
        np.add.at(sums, place, mixed)
        filled[place] = True
        of = np.repeat(np.arange(len(sizes)), count)
        used = np.bincount(of[filled], minlength=len(sizes))
        # Sets with few filled parts may agree in empty ones only.
        keep = filled | (used <= differences)[of]
        part = w.mix(sums + w.mix((level[of] << 32 | np.arange(first[-1]) - first[of]).astype(np.uint64)))
        yield part[keep], of[keep], (2 * np.maximum(used - differences, 1) + smaller)[of[keep]]


def listed_once(part: np.ndarray, node: np.ndarray, need: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The rows, sorted by part and node, without repeats; of several needs the least counts."""
    new = np.ones(len(part), bool)
    new[1:] = (part[1:] != part[:-1]) | (node[1:] != node[:-1])
    first = np.flatnonzero(new)
    return part[first], node[first], np.minimum.reduceat(need, first) if len(first) else need


def runs_and_ties(part: np.ndarray, need: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(first, length, tied, to): the short runs of rows with one part, and for the rows of long runs the run's first.

    A need of 0 stands for many rows.
    """
    new = np.ones(len(part), bool)
    new[1:] = part[1:] != part[:-1]
    first = np.flatnonzero(new)
    length = np.diff(np.append(first, len(part)))
    many = (length > LISTED) | (np.minimum.reduceat(need, first) == 0) if len(first) else length > 0
    tied = np.flatnonzero(np.repeat(many, length) & ~new)
    return first[~many], length[~many], tied, np.repeat(first, length)[tied]


def agreeing_pairs(part: np.ndarray, node: np.ndarray, need: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(a, b, need): pairs of nodes in short runs, with the parts that they must share, and ties in long ones, with 0."""
    first, length, tied, to = runs_and_ties(part, need)
    yield node[to], node[tied], np.zeros(len(tied), np.int64)
    for n in range(2, LISTED + 1):
        at = first[length == n][:, None] + np.arange(n)
        i, j = (at[:, k].ravel() for k in np.triu_indices(n, 1))
        # Two smaller sets meet in their own class.
        apart = (need[i] & need[j] & 1) == 0
        i, j = i[apart], j[apart]
        yield node[i], node[j], np.maximum(need[i], need[j]) >> 1


def candidate_ties(docs: DataFrame, rarity: np.ndarray, size: int, percent: int) -> DataFrame:
    """Ties (a, b) between nodes such that all links lie within their connected components.

    Sets that agree in a part are counted pair by pair where they are few. Where they are many,
    all are tied to one of them. Tasks do so before the shuffle and pass on that one, so a part
    that very many sets have doesn't crowd one task.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in w.pieces(batches):
            codes, offsets = shingle_sets(piece.column("text"), rarity, size)
            nodes = w.signed(set_nodes(codes, offsets))
            for part, of, need in set_parts(codes, offsets, percent):
                part, node = w.signed(part), nodes[of]
                order = np.lexsort((node, part))
                part, node, need = listed_once(part[order], node[order], need[order])
                _, _, tied, to = runs_and_ties(part, need)
                need[to] = 0
                other = np.zeros(len(part), np.int64)
                other[tied] = node[to]
                is_tie = np.zeros(len(part), bool)
                is_tie[tied] = True
                yield pa.record_batch({"part": part, "node": node, "need": need.astype(np.int32), "other": pa.array(other, mask=~is_tie)})

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = lambda a, b, need: pa.record_batch({"a": a, "b": b, "need": need.astype(np.int32)})
        held = [np.zeros(0, np.int64)] * 3
        for batch in batches:
            tie = batch.column("other").is_valid().to_numpy(zero_copy_only=False)
            columns = [batch.column(c).to_numpy() for c in ("part", "node", "need")]
            yield out(columns[1][tie], batch.column("other").drop_null().to_numpy(), np.zeros(tie.sum()))
            part, node, need = listed_once(*(np.concatenate([x, c[~tie]]) for x, c in zip(held, columns)))
            # The last part may go on in the next batch.
            cut = int(np.searchsorted(part, part[-1])) if len(part) else 0
            for found in agreeing_pairs(part[:cut], node[:cut], need[:cut]):
                yield out(*found)
            held = [part[cut:], node[cut:], need[cut:]]
            if len(held[0]) > LISTED:
                yield out(np.repeat(held[1][:1], len(held[1]) - 1), held[1][1:], np.zeros(len(held[1]) - 1))
                held = [held[0][:1], held[1][:1], np.zeros(1, np.int64)]
        for found in agreeing_pairs(*held):
            yield out(*found)

    dealt = docs.select("text").mapInArrow(deal, "part long, node long, need int, other long")
    pairs = dealt.repartition("part").sortWithinPartitions("part", "node").mapInArrow(pair, "a long, b long, need int")
    agreed = pairs.groupBy("a", "b").agg(F.count("*").alias("n"), F.max("need").alias("need"), F.min("need").alias("least"))
    return agreed.where("least = 0 or n >= need").select("a", "b")


def grouped_sets(docs: DataFrame, nodes: DataFrame, groups: DataFrame, rarity: np.ndarray, size: int) -> DataFrame:
    """(node, component, codes): the shingles of every node in a group; `nodes` names a document per node."""
    placed = nodes.join(groups, "node").select("node", "doc_id", "component")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in w.pieces(batches):
            codes, offsets = shingle_sets(piece.column("text"), rarity, size)
            same = np.flatnonzero(w.signed(set_nodes(codes, offsets)) == piece.column("node").to_numpy())
            found = pa.ListArray.from_arrays(offsets.astype(np.int32), w.signed(codes))
            columns = {k: piece.column(k) for k in ("node", "component")} | {"codes": found}
            yield pa.record_batch(columns).take(pa.array(same))

    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(placed, F.col("id").eqNullSafe(F.col("doc_id")))
    return texts.select("text", "node", "component").mapInArrow(sets, "node long, component long, codes array<long>")


def flat_sets(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """(codes, sizes) of the sets in a batch of `grouped_sets`."""
    lists = batch.column("codes")
    return lists.flatten().to_numpy().view(np.uint64), lists.value_lengths().to_numpy().astype(np.int64)


def shingle_slots(codes: np.ndarray) -> np.ndarray:
    return (w.mix(codes) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def shingle_levels(sets: DataFrame) -> np.ndarray:
    """How frequent the shingles of each slot are in all sets, on a logarithmic scale."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in batches:
            seen += np.bincount(shingle_slots(flat_sets(batch)[0]), minlength=len(seen))
        used = np.flatnonzero(seen)
        yield pa.record_batch({"slot": used.astype(np.int32), "n": seen[used]})

    counts = sets.select("codes").mapInArrow(count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    levels = np.zeros(1 << SLOT_BITS, np.uint8)
    levels[counts.column("slot").to_numpy()] = np.minimum(6 * np.log2(counts.column("n").to_numpy()), 255)
    return levels


def split_groups(sets: DataFrame, percent: int) -> DataFrame:
    """(node, component): smaller groups within those of `sets`, which no link can leave either.

    Linked sets share a shingle among the first few of any global order. Here the rarest come
    first, so sets that only have a common passage in them fall apart.
    """
    levels = shingle_levels(sets)

    def first_few(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, sizes = flat_sets(batch)
            owner = np.repeat(np.arange(len(sizes)), sizes)
            order = np.lexsort((codes, levels[shingle_slots(codes)], owner))
            place = np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            taken = place < (sizes - least_overlap(sizes, percent) + 1)[owner]
            codes, owner = codes[order][taken], owner[taken]
            group = batch.column("component").to_numpy().view(np.uint64)[owner]
            yield pa.record_batch({"shingle": w.signed(w.mix(codes + w.mix(group))), "node": batch.column("node").to_numpy()[owner]})

    found = sets.mapInArrow(first_few, "shingle long, node long")
    shared = found.groupBy("shingle").agg(F.min("node").alias("a"), F.max("node").alias("b")).where("a < b").select("shingle", "a")
    return connected_components(found.join(shared, "shingle").select("a", F.col("node").alias("b")))


def links_within_groups(sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Verified links (a, b) between the nodes of each group; `sets` has the shingles of each node."""
    members = groups.groupBy("component").agg(F.count("*").alias("n"))
    placed = groups.join(members, "component").withColumn("blocks", F.ceil(F.col("n") / BLOCK_NODES).cast("int"))
    whole = sets.select("node", "codes").join(placed.select("node", "component", "blocks"), "node")
    # A node in block k of b meets the other blocks in the tasks {k, 0} ... {k, b - 1}.
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = whole.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select(
        "component", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "node", "codes"
    )

    def join(table: pa.Table) -> pa.Table:
        node, first = np.unique(table.column("node").to_numpy(), return_index=True)
        table = table.take(pa.array(first))
        lists = table.column("codes").combine_chunks()
        offsets = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
        side = table.column("block").to_numpy() if table.column("i")[0] != table.column("j")[0] else None
        forest = join_sets(lists.flatten().to_numpy().view(np.uint64), offsets, percent, side)
        tied = np.flatnonzero(forest.up != np.arange(len(node)))
        return pa.table({"a": node[tied], "b": node[forest.up[tied]]})

    return dealt.groupBy("component", "i", "j").applyInArrow(join, "a long, b long")


def link_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of `docs` (doc_id, text, ...).

    Two documents link when the Jaccard similarity of their sets of `size`-word shingles is
    at least `percent` hundredths; `component_id` is the least doc_id reachable by links.

    A null or wordless text has an empty set and links with nothing. A text with fewer than
    `size` words has its word sequence as its only shingle. Repeated rows each get a row; equal
    texts always share a component. A null doc_id is never a component's id unless all its
    members lack one. Other columns are ignored. An empty table gives no rows.
    """
    rarity = word_rarity(docs)
    table = checkpointed(set_table(docs, rarity, size))
    nodes = table.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    groups = connected_components(candidate_ties(docs, rarity, size, percent))
    sets = checkpointed(grouped_sets(docs, nodes, groups, rarity, size))
    links = links_within_groups(sets, split_groups(sets, percent), percent)
    linked = checkpointed(connected_components(links))

    placed = table.select("doc_id", "n_shingles", "node").join(linked, "node", "left")
    placed = placed.withColumn("component", F.coalesce("component", "node"))
    least = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    alone = placed.where("component is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return placed.join(least, "component").select("doc_id", "n_shingles", "component_id").union(alone)


def without_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """`docs` with one document of each group that `link_documents` finds: that of the least doc_id.

    Rows without a doc_id stay, as do documents without words. Rows that share a doc_id stay or
    go together. The rows that stay are unchanged.
    """
    links = link_documents(docs, size, percent)
    copies = links.where("doc_id <> component_id").select(F.col("doc_id").alias("copy_id")).distinct()
    return docs.join(copies, docs["doc_id"].cast("long") == copies["copy_id"], "left_anti")
