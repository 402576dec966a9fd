"""N-gram Jaccard join: link documents whose word shingles overlap enough.

Texts are compared as sets of hashed shingles. Two sets that are similar enough
must share one of their rarest shingles, so only documents that meet in such a
shingle are compared. Those that do are first compared through bitmap
signatures: the bits in which two signatures differ bound the overlap from
above. The exact intersection of the sorted sets decides about the rest.

Equal sets are one node from the start, and every set is first compared only
with the one that leads most of the groups it shares shingles with. What these links
join needs no further comparison; the rest of the group is compared in tiles of
similar size. So a group of thousands of copies costs about as much as its
members, and no link that joins different groups is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.llm.components import add_links, connected_components
from tradelake.llm.tables import (
    array_slices,
    keep,
    keep_only,
    list_column,
    maybe_member,
    membership_bits,
    read_table,
    small_batches,
    sum_arrays,
)
from tradelake.llm.words import WordHasher, mix, shingle_hashes

# Counters of the shingle frequency sketch, and how they are cut into rows.
SKETCH_BITS = 20
SLICE = 1 << 12
# Bits of the signature of a small set; sets up to 4, 16, ... times as large have
# signatures as many times longer.
SIGNATURE_BITS = 512
# Members of the largest group that a set is compared with, and how often.
HUB_TESTS = 8
HUB_ROUNDS = 1
# Smallest keys of a set by which a pair is known to have met before.
FIRST_KEYS = 16


def similar_documents(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """Group the documents that links of similarity ``percent`` or more join.

    A document's set holds its distinct runs of ``width`` words, or its only run
    where it has fewer words; words end at ASCII white space and ASCII capitals
    equal small letters. Returns one row per input row: ``row_key`` (a hash of
    id and text), the id column, ``n_shingles``, and ``component_id``, the
    smallest id in the group. Texts without words (null, empty, blank) are
    linked with nothing and form groups of their own; rows with a null id take
    part, and a group of them alone has a null component_id. Repeated rows are
    equal texts, hence linked. Other columns of ``docs`` are ignored.
    """
    rows = docs.select(
        F.xxhash64(id_column, text_column).alias("row_key"),
        F.col(id_column).alias("id"),
        F.col(text_column).cast("string").alias("text"),
    )
    signed = keep(_signatures(rows, width, percent), "signatures")
    nodes = signed.where("n_shingles > 0").dropDuplicates(["set_id"])
    nodes = keep(nodes.select("set_id", "row_key", F.col("n_shingles").alias("n"), "signature", "keys"), "sets")
    groups = keep_only(lambda: _joined_sets(rows, nodes, width, percent), "components")
    placed = signed.select("row_key", "id", "n_shingles", "set_id").join(
        groups.withColumnRenamed("node", "set_id"), "set_id", "left"
    )
    placed = keep(placed.select("row_key", "id", "n_shingles", F.coalesce("root", "set_id").alias("root")), "placed")
    shared = placed.where("n_shingles > 0").groupBy("root").agg(F.min("id").alias("least"), F.count("*").alias("n"))
    shared = keep(shared.where("n > 1").select("root", "least"), "groups")
    return placed.join(shared, "root", "left").select(
        "row_key", F.col("id").alias(id_column), "n_shingles", F.coalesce("least", "id").alias("component_id")
    )


def keep_one_each(docs: DataFrame, groups: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` without the further members of each group.

    ``groups`` comes from ``similar_documents`` over the same rows. The row with
    the group's smallest id stays; of rows equal in id and text, one stays.
    Groups without any id keep all their rows.
    """
    key = F.xxhash64(id_column, text_column)
    in_groups = F.col("row_key").alias("_group_key")
    dropped = groups.where(f"{id_column} <> component_id").select(in_groups).distinct()
    dropped = keep(dropped, "dropped")
    repeated = keep(groups.groupBy("row_key").count().where("count > 1").select(in_groups), "repeated")
    same = F.col("_row_key") == F.col("_group_key")
    left = docs.withColumn("_row_key", key).join(dropped, same, "left_anti")
    if repeated.isEmpty():
        return left.drop("_row_key")
    once = left.join(repeated, same, "left_semi").dropDuplicates(["_row_key"])
    return left.join(repeated, same, "left_anti").unionByName(once).drop("_row_key")


def _joined_sets(rows: DataFrame, nodes: DataFrame, width: int, percent: int) -> DataFrame:
    """The (node, root) of each set id that has a link, as all links join them."""
    # Dealt out by key once, both to count the sets of each key and to list them.
    postings = nodes.select("set_id", F.explode("keys").alias("key")).repartition("key")
    ends = F.min("set_id").alias("leader"), F.max("set_id").alias("last")
    met = postings.groupBy("key").agg(*ends, F.count("*").alias("n")).where("n > 1")
    met = keep(postings.join(met, "key").where("n > 2 or set_id = leader"), "shared-keys")
    # Most keys join two sets, which are a pair at once.
    two = met.where("n = 2").select(F.col("leader").alias("a"), F.col("last").alias("b"))
    members = keep(met.where("n > 2").select("key", "set_id", "leader"), "members")

    def check(pairs: DataFrame) -> DataFrame:
        return _verified(pairs, rows, nodes, width, percent)

    leaders = members.groupBy(F.col("set_id").alias("a")).agg(F.mode("leader", True).alias("b"))
    roots = keep_only(lambda: connected_components(check(leaders.union(two))), "roots")
    # Where many copies meet, links between a few of them join most of the groups:
    # each set is first compared with some of the largest group it shares keys
    # with, and only what is still apart is compared in full.
    rounds = [partial(_with_largest_group, number=i) for i in range(HUB_ROUNDS)]
    for pairs_of in (*rounds, lambda placed: _tiles(placed, nodes, percent)):

        def compare(roots: DataFrame = roots, pairs_of: Callable[[DataFrame], DataFrame] = pairs_of) -> DataFrame:
            placed = members.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
            placed = keep(placed.select("key", "set_id", F.coalesce("root", "set_id").alias("root")), "placed-members")
            return add_links(roots, check(pairs_of(placed)))

        roots = keep_only(compare, "roots")
    return roots


def _with_largest_group(members: DataFrame, number: int) -> DataFrame:
    """Each set with up to HUB_TESTS members of the largest groups it shares a
    key with, unless it is in them: as many rows as sets, however many meet.
    Every round ``number`` draws other members."""
    some = (F.min_by("set_id", F.xxhash64("set_id", "key", F.lit(number), F.lit(i))) for i in range(HUB_TESTS))
    groups = members.groupBy("key", "root").agg(F.count("*").alias("n"), F.array(*some).alias("some"))
    largest = groups.groupBy("key").agg(
        F.max_by(F.struct("root", "some"), F.struct("n", "root")).alias("hub"), F.count("*").alias("groups")
    )
    met = members.join(largest.where("groups > 1").select("key", "hub"), "key").where("root <> hub.root")
    other = F.get("hub.some", F.pmod("set_id", F.lit(HUB_TESTS)).cast("int"))
    drawn = F.struct(F.xxhash64(other, F.lit(number)).alias("order"), other.alias("b"))
    tests = met.groupBy(F.col("set_id").alias("a")).agg(F.slice(F.array_sort(F.collect_set(drawn)), 1, HUB_TESTS).alias("drawn"))
    return tests.select("a", F.explode("drawn.b").alias("b"))


def _tiles(members: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs of different groups that share a key and may be similar enough.

    A tile holds the sets of one key and one band of sizes. A set meets those
    of its size or less, which may lie in the band below its own.
    """
    several = members.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"))
    several = keep(several.where("low < high").select("key"), "open-keys")
    inside = keep(members.join(several, "key"), "open-members")
    first = inside.groupBy("set_id").agg(F.slice(F.array_sort(F.collect_set("key")), 1, FIRST_KEYS).alias("first_keys"))
    sized = inside.join(nodes.select("set_id", "n", "signature"), "set_id").join(first, "set_id")
    sized = keep(sized.select("key", "set_id", "root", "n", "signature", "first_keys"), "tiles")
    columns = ("set_id", "root", "n", "signature", "first_keys")
    small = sized.select("key", _band(F.col("n")).alias("band"), *(F.col(c).alias(f"a_{c}") for c in columns))
    bands = F.sequence(_band(F.ceil(F.col("n") * percent / 100)), _band(F.col("n")))
    large = sized.select("key", F.explode(bands).alias("band"), *(F.col(c).alias(f"b_{c}") for c in columns))
    in_order = "a_n < b_n or (a_n = b_n and a_set_id < b_set_id)"
    # A pair counts under the smallest key it shares. Near copies share most of
    # their keys, so one of the first tells; other pairs repeat a few times at most.
    once = F.col("key") == F.coalesce(F.array_min(F.array_intersect("a_first_keys", "b_first_keys")), F.col("key"))
    pairs = small.join(large, ["key", "band"]).where("a_root <> b_root").where(in_order).where(once).where(_may_link(percent))
    return pairs.select(F.col("a_set_id").alias("a"), F.col("b_set_id").alias("b"))


def _band(size: Column) -> Column:
    """Sizes from a power of four up to the next."""
    return F.floor((F.length(F.bin(size)) - 1) / 2).cast("int")


def _may_link(percent: int) -> Column:
    """Whether the sizes and signatures of a and b allow the wanted overlap.

    Each bit holds the parity of the elements hashed to it, so differing bits
    count at most the elements that only one of the sets has.
    """
    length = F.least(F.size("a_signature"), F.size("b_signature"))
    differ = F.aggregate(
        F.zip_with(_folded("a_signature", length), _folded("b_signature", length), lambda x, y: F.bit_count(x.bitwiseXOR(y))),
        F.lit(0),
        lambda total, bits: total + bits,
    )
    total = F.col("a_n") + F.col("b_n")
    most = (total - differ) / 2
    near = 100 * F.least("a_n", "b_n") >= percent * F.greatest("a_n", "b_n")
    return near & (100 * most >= percent * (total - most))


def _folded(signature: str, length: Column) -> Column:
    """A signature at the given length, its own or a quarter of it.

    Sets of similar size differ by one step in length at most; the quarters of
    the longer signature, laid over each other, are its shorter form.
    """

    def overlay(word: Column, i: Column) -> Column:
        for quarter in (1, 2, 3):
            word = word.bitwiseXOR(F.get(signature, (i + length * quarter).cast("int")))
        return word

    return F.when(F.size(signature) == length, F.col(signature)).otherwise(
        F.transform(F.slice(signature, 1, length), overlay)
    )


def _verified(pairs: DataFrame, rows: DataFrame, nodes: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) of set ids whose sets are similar enough, each once."""
    pairs = pairs.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    for side in ("a", "b"):
        light = nodes.select(
            F.col("set_id").alias(side), F.col("n").alias(f"{side}_n"), F.col("signature").alias(f"{side}_signature")
        )
        pairs = pairs.join(light, side)
    pairs = keep(pairs.where(_may_link(percent)).select("a", "b"), "pairs")
    involved = keep(pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct(), "involved")
    sets = keep(_whole_sets(rows, nodes, involved, width), "sets")
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("set_id").alias(side), F.col("hashes").alias(f"{side}_hashes")), side)

    def intersect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (batch.column(f"{side}_hashes") for side in ("a", "b"))
            linked = np.zeros(len(batch), bool)
            for i in range(len(batch)):
                x, y = a[i].values.to_numpy(), b[i].values.to_numpy()
                both = len(np.intersect1d(x, y, assume_unique=True))
                linked[i] = 100 * both >= percent * (len(x) + len(y) - both)
            yield batch.select(["a", "b"]).filter(pa.array(linked))

    return keep(pairs.mapInArrow(intersect, "a long, b long"), "verified")


def _whole_sets(rows: DataFrame, nodes: DataFrame, involved: DataFrame, width: int) -> DataFrame:
    """The sorted shingle sets of the ``involved`` set ids.

    They are computed again from the texts, so that the many sets that resemble
    no other are never stored.
    """
    texts = nodes.join(involved, "set_id", "left_semi").select("row_key")
    wanted = rows.sparkSession.sparkContext.broadcast(membership_bits(texts, "row_key"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            batch = batch.filter(pa.array(maybe_member(wanted.value, batch.column("row_key").to_numpy().view(np.uint64))))
            for piece in small_batches(batch):
                sets = _distinct(hasher, piece.column("text"), width)
                ids = pa.array([_set_id(s) for s in sets], pa.int64())
                yield pa.RecordBatch.from_arrays([ids, list_column(sets)], ["set_id", "hashes"])

    built = rows.select("row_key", "text").mapInArrow(build, "set_id long, hashes array<long>")
    return built.join(involved, "set_id", "left_semi").dropDuplicates(["set_id"])


def _signatures(rows: DataFrame, width: int, percent: int) -> DataFrame:
    """Per row its set's size and identity, and the keys it must meet others in:
    its rarest shingles, one more than it may lack of a similar set."""
    sketch = rows.sparkSession.sparkContext.broadcast(_shingle_counts(rows.select("text"), width))
    id_type = rows.schema["id"].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for piece in small_batches(batch):
                sets = _distinct(hasher, piece.column("text"), width)
                keys = []
                for s in sets:
                    rarest = np.argsort(sketch.value[s >> np.uint64(64 - SKETCH_BITS)], kind="stable")
                    keys.append(s[rarest[: len(s) - (percent * len(s) + 99) // 100 + 1]] if len(s) else s)
                yield pa.RecordBatch.from_arrays(
                    [
                        piece.column("row_key"),
                        piece.column("id"),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64()),
                        list_column([_signature(s) for s in sets]),
                        list_column(keys),
                    ],
                    ["row_key", "id", "n_shingles", "set_id", "signature", "keys"],
                )

    columns = f"row_key long, id {id_type}, n_shingles long, set_id long, signature array<long>, keys array<long>"
    return rows.mapInArrow(sign, columns)


def _shingle_counts(texts: DataFrame, width: int) -> np.ndarray:
    """How often shingles occur in all texts, counted in a table of fixed size.

    Tasks send their tables in slices that are added up by slice, so no task
    and no group holds more than one table. Counts only order the shingles;
    where several share a counter, results stay exact.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, total = WordHasher(), np.zeros(1 << SKETCH_BITS, np.int64)
        for batch in batches:
            for piece in small_batches(batch):
                hashes, _ = shingle_hashes(*hasher.hash_texts(piece.column("text")), width)
                np.add(total, np.bincount(hashes >> np.uint64(64 - SKETCH_BITS), minlength=len(total)), out=total)
        yield array_slices({i: part for i, part in enumerate(total.reshape(-1, SLICE)) if part.any()})

    counted = sum_arrays(texts.mapInArrow(count, "slice int, counts array<long>"))
    sketch = np.zeros(1 << SKETCH_BITS, np.int64).reshape(-1, SLICE)
    for i, part in counted.items():
        sketch[i] = part
    return sketch.reshape(-1)


def _distinct(hasher: WordHasher, texts: pa.Array, width: int) -> list[np.ndarray]:
    hashes, bounds = shingle_hashes(*hasher.hash_texts(texts), width)
    return [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def _set_id(shingles: np.ndarray) -> int:
    """A hash of a whole set, the same in any order of its elements."""
    return int(mix(np.array([mix(shingles ^ np.uint64(0x5E7)).sum(dtype=np.uint64)])).view(np.int64)[0])


def _signature(shingles: np.ndarray) -> np.ndarray:
    bits = SIGNATURE_BITS
    while bits < len(shingles):
        bits *= 4
    odd = np.bincount(shingles & np.uint64(bits - 1), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles: per
    document its id, the size of its set and the smallest id of its group."""
    groups = similar_documents(read_table(spark, data_dir, "documents"), width=4, percent=85)
    return groups.select("doc_id", "n_shingles", "component_id")
