"""Documents linked by a high overlap of their three-word shingles, found by way of groups of similar documents.

Documents are sorted by their least shingle hashes, and those with the same least hash are cut into groups of up to
64, each with the first such document as a common member. A group keeps the union of
its members' shingles and, for each of them, one bit per member that has it. A document can only be linked to a
member if enough of its shingles are in the union; then the bits give its overlap with all members at once.

Which groups a document has to look at follows from parts of its set: linked sets differ in so few shingles that
some part of some ten shingles is the same in both. Documents that share no part with any other are done after that.
Of those that do, bits that count shingles modulo two rule out most pairs that aren't linked, and never a link.
Each document is first held against one other for each of its parts, which ties most linked ones together; only those
still apart are then held against all that share a part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.llm.near_duplicates import PARITY_COLUMNS, parities
from cinelake.llm.shingles import mix, set_digests, shingle_sets
from cinelake.llm.tables import saved
from cinelake.llm.text_arrays import slices
from cinelake.operators.components import component_roots
from cinelake.operators.skew import join_dealt

SHINGLE_WORDS = 3
#: Links need 100 * intersection >= PERCENT * union.
PERCENT = 90
#: Members of a group, one for each bit of a 64-bit number.
MEMBERS = 64
SLICE_BYTES = 4 << 20
KEY = ["key_1", "key_2"]
LEAST = ["least_1", "least_2"]
#: Bits that mark the ids whose texts are needed; a power of two. More ids than bits only let more other texts through.
MARKS = 1 << 24


def size_classes(largest: int) -> np.ndarray:
    """Largest size of each class of set sizes; linked sets are in the same class or in neighbouring ones."""
    ends = [0]
    while ends[-1] < largest:
        ends.append(100 * (ends[-1] + 1) // PERCENT)
    return np.array([*ends[1:], 100 * (ends[-1] + 1) // PERCENT], np.int64)


def part_keys(shingles: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of each set, of which linked sets share one, and where each set's begin (one more at the end).

    Linked sets of up to ``size`` elements differ in at most ``differ`` of them. If the range of all shingles is cut into
    ``differ + 2`` parts, two parts at least hold the same elements of both. Each part with elements gives a key. If both
    parts are empty, that pair of them is the key. A set gives keys for the sizes of its own class and of the next one.
    """
    sizes = np.diff(at)
    ends = size_classes(int(sizes.max(initial=1)))
    own = np.searchsorted(ends, sizes)
    keys, owners = [], []
    for step in (0, 1):
        kind = own + step
        differ = 2 * (100 - PERCENT) * ends[kind] // (100 + PERCENT)
        parts = np.where((sizes > 0) & (differ > 0), differ + 2, 0)  # sets that can't differ are equal
        owner = np.repeat(np.arange(len(sizes)), sizes)
        used = parts[owner] > 0
        owner, own_shingles = owner[used], shingles[used]
        if not len(owner):
            continue
        # Shingles are in order, so those of a part follow one another.
        part = ((own_shingles >> np.uint64(32)) * parts[owner].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        first = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(part, prepend=-1) != 0))
        owner, part = owner[first], part[first]
        place = (kind[owner].astype(np.uint64) << np.uint64(32)) + part.astype(np.uint64)
        keys.append(mix(np.add.reduceat(mix(own_shingles + np.uint64(3)), first) + mix(place)))
        owners.append(owner)
        filled = np.bincount(owner, minlength=len(sizes))
        for k in np.flatnonzero(parts - filled > 1):
            empty = np.setdiff1d(np.arange(parts[k]), part[np.searchsorted(owner, k) : np.searchsorted(owner, k, "right")]).astype(np.uint64)
            a, b = np.triu_indices(len(empty), 1)
            keys.append(mix(mix((np.uint64(kind[k]) << np.uint64(32)) + empty[a]) + empty[b]))
            owners.append(np.full(len(a), k))
    if not keys:
        return np.empty(0, np.int64), np.zeros(len(at), np.int64)
    keys, owners = np.concatenate(keys), np.concatenate(owners)
    return keys[np.argsort(owners, kind="stable")].view(np.int64), np.append(0, np.cumsum(np.bincount(owners, minlength=len(sizes))))


def least_hashes(shingles: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
    """The least of each set's elements in two random orders; similar sets mostly have the same."""
    full, out = np.diff(at) > 0, []
    for seed in (1, 2):
        out.append(np.zeros(len(full), np.int64))
        if full.any():
            out[-1][full] = np.minimum.reduceat(mix(shingles + np.uint64(seed)), at[:-1][full]).view(np.int64)
    return out


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = 0
        for texts in slices(batch.column(1), SLICE_BYTES):
            shingles, at = shingle_sets(texts, SHINGLE_WORDS)
            parts, parts_at = part_keys(shingles, at)
            columns = [pa.array(np.diff(at), pa.int64()), *map(pa.array, set_digests(shingles, at)), *map(pa.array, least_hashes(shingles, at))]
            columns.append(pa.ListArray.from_arrays(pa.array(parts_at, pa.int32()), pa.array(parts)))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(done, len(texts)), *columns], names=["doc_id", "n", *KEY, *LEAST, "parts"])
            done += len(texts)


def overlaps(bits: np.ndarray) -> np.ndarray:
    """For each of the 64 members, how many of the numbers have its bit."""
    return np.unpackbits(bits.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)


def _cut_into_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``group, node``: groups of neighbours, given nodes in order of their least hashes."""
    group, least, first, size = (TaskContext.get().partitionId() << 32) - 1, None, None, 0
    for batch in batches:
        out = []
        for node, now in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if now != least:
                group, least, first, size = group + 1, now, node, 0
            elif size == MEMBERS:
                group, size = group + 1, 1
                out.append((group, first))
            size += 1
            out.append((group, node))
        groups, nodes = zip(*out) if out else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(groups, pa.int64()), pa.array(nodes, pa.int64())], names=["group", "node"])


class Group:
    """The union of up to 64 sets, with a bit for each set that has an element."""

    def __init__(self, members: dict[int, np.ndarray]):
        self.nodes, sets = np.array(list(members)), list(members.values())
        self.sizes = np.array([len(s) for s in sets])
        self.union, place = np.unique(np.concatenate(sets), return_inverse=True)
        self.bits = np.zeros(len(self.union), np.uint64)
        np.bitwise_or.at(self.bits, place, np.uint64(1) << np.repeat(np.arange(len(sets), dtype=np.uint64), self.sizes))

    def linked_to(self, shingles: np.ndarray) -> np.ndarray:
        """Members linked to a set; they are only looked at if the union has enough of its elements."""
        place = np.minimum(np.searchsorted(self.union, shingles), len(self.union) - 1)
        inside = self.union[place] == shingles
        if 100 * inside.sum() < PERCENT * len(shingles):
            return self.nodes[:0]
        shared = overlaps(self.bits[place[inside]])[: len(self.nodes)]
        return self.nodes[100 * shared >= PERCENT * (len(shingles) + self.sizes - shared)]


def node_sets(keys: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As :func:`shingle_sets`, and whether each text is the one that its node stands for (others may share its id)."""
    shingles, at = shingle_sets(texts, SHINGLE_WORDS)
    return shingles, at, set_digests(shingles, at)[0] == np.asarray(keys)


def _with_parities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of nodes with their sets' sizes and parity bits; those that only share a node's id are left out."""
    for batch in batches:
        done = 0
        for texts in slices(batch.column(2), SLICE_BYTES):
            own = batch.slice(done, len(texts))
            shingles, at, right = node_sets(own.column(1), texts)
            columns = [*own.columns, pa.array(np.diff(at), pa.int64()), *map(pa.array, parities(shingles, at).view(np.int64).T.copy())]
            yield pa.RecordBatch.from_arrays(columns, names=["node", "key_1", "text", "n", *PARITY_COLUMNS]).filter(pa.array(right))
            done += len(texts)


def links_within(group: Group, members: dict[int, np.ndarray]) -> list[tuple[int, int]]:
    """Links that tie together all members that hang together, one less than there are of them."""
    root, links = {node: node for node in members}, []
    for node, own in members.items():
        for other in group.linked_to(own).tolist():
            old, new = root[node], root[other]
            if old != new:
                links.append((node, other))
                root = {n: new if r == old else r for n, r in root.items()}
    return links


def _search_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links ``a, b`` within groups, and from other documents to their members.

    Rows are ``group, asks, node, key_1, text`` in order of the first two: the members of a group, then the
    documents that look at it. Only one group is held at a time. A node may be repeated.
    """
    now, members, group = None, {}, None
    for batch in batches:
        done, links = 0, []
        groups, asks, nodes = (batch.column(c).to_pylist() for c in range(3))
        for texts in slices(batch.column(4), SLICE_BYTES):
            shingles, at, right = node_sets(batch.column(3).slice(done, len(texts)), texts)
            for k in np.flatnonzero(right).tolist():
                own, node = shingles[at[k] : at[k + 1]], nodes[done + k]
                if groups[done + k] != now:
                    if group is None and len(members) > 1:
                        links += links_within(Group(members), members)
                    now, members, group = groups[done + k], {}, None
                if not asks[done + k]:
                    members[node] = own.copy()
                    continue
                group = group or Group(members)
                links += [(node, other) for other in group.linked_to(own).tolist()]
            done += len(texts)
        yield _link_batch(links)
    if group is None and len(members) > 1:
        yield _link_batch(links_within(Group(members), members))


def _link_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*links) if links else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def rows_with_ids(rows: DataFrame, ids: DataFrame, id: str) -> DataFrame:
    """``rows`` without most of those whose ``id`` isn't in ``ids``, so that a join needn't move them.

    Each id marks one of :data:`MARKS` bits. Every task gets all bits, whose size doesn't grow with the table.
    """
    place = F.xxhash64(id).bitwiseAND(MARKS - 1)
    marks = ids.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(place & 63 as int)))").alias("bits"))
    there = F.expr("shiftright(bits, cast(place & 63 as int)) & 1L = 1L")
    return rows.withColumn("place", place).join(F.broadcast(marks), (F.shiftright("place", 6) == F.col("word")) & there, "left_semi").drop("place")


def may_link(one: str, two: str) -> str:
    """Condition that holds for all linked sets ``one`` and ``two``: their sizes and parity bits differ in so little."""
    unlike = " + ".join(f"bit_count({one}.{name} ^ {two}.{name})" for name in PARITY_COLUMNS)
    sizes = f"100 * least({one}.n, {two}.n) >= {PERCENT} * greatest({one}.n, {two}.n)"
    return f"{sizes} and {100 + PERCENT} * ({unlike}) <= {100 - PERCENT} * ({one}.n + {two}.n)"


def similar_documents(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Two documents are linked if their sets of three-word shingles have a Jaccard similarity of :data:`PERCENT`
    hundredths or more; ``component_id`` is the smallest id reachable over links. A text of one or two words is one
    shingle. Null texts and texts without words have no shingles and no links. Rows that repeat an id are compared by
    their own texts. Other columns are ignored.
    """
    docs = docs.select(F.col(id).alias("doc_id"), F.col(text).alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.mapInArrow(_describe, f"doc_id {id_type}, n bigint, key_1 bigint, key_2 bigint, least_1 bigint, least_2 bigint, parts array<bigint>")
    rows = saved(rows.withColumn("row", F.monotonically_increasing_id()), "set_parts")

    # Equal sets are one node from here on, so exact copies cost nothing more.
    firsts = [F.first(name).alias(name) for name in ("n", *LEAST)]
    nodes = saved(rows.where("n > 0").groupBy(*KEY).agg(F.min("row").alias("node"), F.min("doc_id").alias("least"), *firsts), "nodes")
    parts = rows.select(F.col("row").alias("node"), "parts").join(nodes.select("node"), "node", "left_semi").select("node", F.explode("parts").alias("part"))
    sharing = Window.partitionBy("part")
    parts = parts.select("node", "part", F.min("node").over(sharing).alias("low"), F.max("node").over(sharing).alias("high"))
    parts = saved(parts.where("low < high").drop("high"), "shared_parts")
    places = saved(nodes.join(parts.select("node").distinct(), "node", "left_semi").select("node", *LEAST), "places")
    order = [*LEAST, "node"]
    places = saved(places.repartitionByRange(*order).sortWithinPartitions(*order).select("node", "least_1").mapInArrow(_cut_into_groups, "group bigint, node bigint"), "members")

    # A node's text is that of its least id; of rows that repeat the id, those with other sets drop out.
    members = places.select("group", F.lit(False).alias("asks"), "node")
    named = saved(nodes.join(places.select("node").distinct(), "node").select("node", "key_1", F.col("least").alias("id")), "named")
    texts = rows_with_ids(docs, named.select(F.col("id").alias("doc_id")), "doc_id").join(named, F.col("doc_id").eqNullSafe(F.col("id")))
    bits = ", ".join(f"{name} bigint" for name in PARITY_COLUMNS)
    texts = saved(texts.select("node", "key_1", "text").mapInArrow(_with_parities, f"node bigint, key_1 bigint, text string, n bigint, {bits}"), "texts")

    def links_in(wanted: DataFrame, name: str) -> DataFrame:
        # Written first, so that Spark knows whether they are few enough to find their texts without a shuffle.
        rows = saved(wanted, "wanted").join(texts.select("node", "key_1", "text"), "node").select("group", "asks", "node", "key_1", "text")
        return saved(rows.repartition("group").sortWithinPartitions("group", "asks").mapInArrow(_search_groups, "a bigint, b bigint"), name)

    def links_to(looks: DataFrame, name: str) -> DataFrame:
        """Links from documents to members of the groups that they look at."""
        looks = saved(looks.select("q.node", "g.group").distinct(), "looks")
        asking = looks.select("group", F.lit(True).alias("asks"), "node")
        return links_in(members.join(looks.select("group").distinct(), "group", "left_semi").union(asking), name)

    several = places.groupBy("group").agg(F.count("*").alias("n")).where("n > 1").select("group")
    links = links_in(members.join(several, "group", "left_semi"), "inner_links")

    # A node in several groups is looked for in one of them.
    traits = places.groupBy("node").agg(F.min("group").alias("group")).join(texts.select("node", "n", *PARITY_COLUMNS).dropDuplicates(["node"]), "node")

    def with_roots(links: DataFrame) -> DataFrame:
        return saved(traits.join(component_roots(links), "node", "left").withColumn("root", F.coalesce("root", "node")), "traits")

    # First every document and the least one with the same part.
    now = with_roots(links)
    pairs = parts.where("low < node").select("low", F.col("node").alias("asking")).distinct()
    pairs = pairs.join(now.alias("q"), F.expr("asking = q.node")).join(now.alias("g"), F.expr("low = g.node"))
    links = links.union(links_to(pairs.where(f"q.root <> g.root and {may_link('q', 'g')}"), "first_links"))

    # Then all that share a part and are still apart.
    now = with_roots(links)
    placed = parts.select("node", "part").join(now.select("node", "root"), "node")
    several = placed.groupBy("part").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("part")
    placed = saved(placed.select("node", "part").join(several, "part"), "placed").join(now, "node")
    pairs = placed.alias("q").join(placed.alias("g"), F.expr(f"q.part = g.part and q.root < g.root and {may_link('q', 'g')}"))
    roots = component_roots(links.union(links_to(pairs, "last_links")))

    tied = nodes.select(*KEY, "node", "least").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    tied = saved(tied, "tied")
    classes = tied.join(tied.groupBy("root").agg(F.min("least").alias("component_id")), "root").select(*KEY, "component_id")
    found = join_dealt(rows.select("doc_id", "n", *KEY), classes, KEY, "left")
    return found.select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
