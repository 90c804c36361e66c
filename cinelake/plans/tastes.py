"""What members like: films liked alike, and films to recommend to each member.

A member's current rating of a film counts. Members differ in how kindly they rate, so both jobs
look at how far a rating lies from what the member, and for recommendations the film, gets on
average.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.operators.rows import with_dense_numbers
from cinelake.operators.skew import join_dealt
from cinelake.plans.model import MAX_RATING, MIN_RATING
from cinelake.plans.ratings import latest_per_user_film
from cinelake.sources.run_tables import run_table
from cinelake.sources.tables import member_ratings

#: Films reported for a film or a member.
TOP = 10
#: Ratings that a film's or member's deviation from the mean is weighed against.
SHRINKAGE = 5.0
#: Size and regularisation of the learned tastes.
RANK, REGULARISATION, PASSES, SEED = 12, 0.15, 10, 17
#: Members and films that meet in one task, and how many of the members are scored at a time.
MEMBER_BLOCK, FILM_BLOCK, SCORED_MEMBERS = 4096, 16384, 256
#: Films are compared in at least so many blocks, of about so many films at most, and so many pairs of ratings at a time.
LEAST_BLOCKS, COMPARED_FILMS, RATING_PAIRS = 8, 2048, 1 << 20


class FilmProducts:
    """Sums over the members who rated both, for every film of one block with every film of another."""

    def __init__(self, ids: tuple[np.ndarray, np.ndarray], norms: tuple[np.ndarray, np.ndarray], same: bool):
        self.ids, self.norms, self.same = ids, norms, same
        self.dot, self.common = np.zeros(len(ids[0]) * len(ids[1])), np.zeros(len(ids[0]) * len(ids[1]), np.int64)

    def add(self, places: tuple[pa.ListArray, pa.ListArray], values: tuple[pa.ListArray, pa.ListArray]) -> None:
        """Add the ratings of some members: for each, the places of the films in both blocks and their ratings."""
        sizes = [np.asarray(pc.list_value_length(lists), np.int64) for lists in places]
        starts = [np.append(0, np.cumsum(n)) for n in sizes]
        flat, d = ([np.asarray(lists.flatten()) for lists in both] for both in (places, values))
        # Each rating of the first block meets all that its member gave in the second one.
        member = np.repeat(np.arange(len(sizes[0])), sizes[0])
        meets, first = sizes[1][member], starts[1][member]
        before = np.append(0, np.cumsum(meets))
        at = 0
        while at < len(member):
            end = max(at + 1, int(np.searchsorted(before, before[at] + RATING_PAIRS, "right")) - 1)
            one = np.repeat(np.arange(at, end), meets[at:end])
            two = np.arange(before[at], before[end]) - before[one] + first[one]
            cell = flat[0][one] * len(self.ids[1]) + flat[1][two]
            self.dot += np.bincount(cell, d[0][one] * d[1][two], len(self.dot))
            self.common += np.bincount(cell, minlength=len(self.dot))
            at = end

    def most_alike(self) -> Iterator[pa.RecordBatch]:
        """The :data:`TOP` most similar films of the other block for each film of either."""
        shape = len(self.ids[0]), len(self.ids[1])
        alike = np.floor(self.dot.reshape(shape) / np.sqrt(np.outer(*self.norms)) * 1e6 + 0.5) / 1e6
        if self.same:
            np.fill_diagonal(alike, 0)
        alike[alike <= 0] = -np.inf
        common = self.common.reshape(shape)
        for scores, n, films, others in ((alike, common, *self.ids), (alike.T, common.T, *self.ids[::-1]))[: 1 if self.same else 2]:
            row, column = best_open_films(scores, others, pa.array([[]] * len(films), pa.list_(pa.int64())))
            columns = films[row], others[column], scores[row, column], n[row, column]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["movieId", "similar_id", "similarity", "n_common"])


def _compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Most similar films of each pair of blocks.

    Rows are ``a, b, rated, places_a, values_a, places_b, values_b`` in order of the first three. The first row of a pair
    of blocks isn't ``rated``: it has the films' ids and norms. Each of the others has one member's ratings.
    """
    products = None
    for batch in batches:
        heads = np.flatnonzero(~np.asarray(batch.column(2).cast(pa.int8()), bool))
        for start, end in zip([0, *heads], [*heads, len(batch)]):
            some = batch.slice(start, end - start)
            if start in heads and len(some):
                if products:
                    yield from products.most_alike()
                ids_a, norms_a, ids_b, norms_b = (np.asarray(some.column(c)[0].values) for c in range(3, 7))
                products = FilmProducts((ids_a, ids_b), (norms_a, norms_b), some.column(0)[0] == some.column(1)[0])
                some = some.slice(1)
            if len(some):
                products.add((some.column(3), some.column(5)), (some.column(4), some.column(6)))
    if products:
        yield from products.most_alike()


def similar_films(ratings: DataFrame) -> DataFrame:
    """``movieId, rank, similar_id, similarity, n_common``: the films that the same members rate alike.

    The similarity is the cosine of the films' rating vectors, each rating taken relative to its
    member's mean. Films are dealt into blocks, and each pair of blocks meets in one task, which reads the members'
    ratings one after another and returns only the most similar films.
    """
    # Kept, as the means, the search for very active members and the join all start from it.
    counted = run_table(latest_per_user_film(ratings).select("userId", "movieId", "rating"), "counted").rows
    means = counted.groupBy("userId").agg(F.avg("rating").alias("mean"))
    centred = run_table(join_dealt(counted, means, ["userId"]).select("userId", "movieId", (F.col("rating") - F.col("mean")).alias("d")), "centred").rows
    norms = run_table(centred.groupBy("movieId").agg(F.sum(F.col("d") * F.col("d")).alias("norm")).where("norm > 0"), "norms").rows
    blocks = max(LEAST_BLOCKS, -(-norms.count() // COMPARED_FILMS))
    films = norms.withColumn("block", F.pmod(F.xxhash64("movieId"), F.lit(blocks)).cast("int"))
    films = films.withColumn("place", F.row_number().over(Window.partitionBy("block").orderBy("movieId")).cast("bigint") - 1)

    def pairs_of_blocks(lists: DataFrame, on: str, rated: bool) -> DataFrame:
        pairs = lists.alias("x").join(lists.alias("y"), F.expr(f"{on} x.block <= y.block"))
        return pairs.select(F.col("x.block").alias("a"), F.col("y.block").alias("b"), F.lit(rated).alias("rated"), "x.places", "x.values", "y.places", "y.values")

    shelves = films.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("movieId", "norm"))).alias("l"))
    shelves = shelves.select("block", F.col("l.movieId").alias("places"), F.col("l.norm").alias("values"))
    given = join_dealt(centred, films.select("movieId", "block", "place"), ["movieId"]).repartition("userId")
    given = given.groupBy("userId", "block").agg(F.collect_list(F.struct("place", "d")).alias("l"))
    given = given.select("userId", "block", F.col("l.place").alias("places"), F.col("l.d").alias("values"))
    rows = pairs_of_blocks(shelves, "", False).union(pairs_of_blocks(given, "x.userId = y.userId and", True))
    rows = rows.toDF("a", "b", "rated", "places_a", "values_a", "places_b", "values_b").repartition("a", "b").sortWithinPartitions("a", "b", "rated")
    best = rows.mapInArrow(_compare_blocks, "movieId bigint, similar_id bigint, similarity double, n_common bigint")
    order = Window.partitionBy("movieId").orderBy(F.col("similarity").desc(), "similar_id")
    top = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP)
    return top.select("movieId", "rank", "similar_id", "similarity", "n_common")


def _deviations(ratings: DataFrame, key: str, name: str) -> DataFrame:
    """Mean of ``left_over`` per key, drawn towards 0 where there are few ratings."""
    return ratings.groupBy(key).agg((F.sum("left_over") / (F.count(F.lit(1)) + SHRINKAGE)).alias(name))


def best_open_films(scores: np.ndarray, ids: np.ndarray, rated: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the :data:`TOP` highest scores of each row, ties by smaller id, without films that the row's member rated.

    ``ids`` are the films of the columns, in ascending order. ``scores`` is changed.
    """
    known, owner = np.asarray(rated.flatten()), np.asarray(pc.list_parent_indices(rated))
    place = np.minimum(np.searchsorted(ids, known), len(ids) - 1)
    here = ids[place] == known
    scores[owner[here], place[here]] = -np.inf
    least = np.partition(scores, -TOP, axis=1)[:, -TOP] if len(ids) > TOP else np.full(len(scores), -np.inf)
    row, column = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    best = np.arange(len(row)) - np.searchsorted(row, row) < TOP
    return row[best], column[best]


def _best_of_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The :data:`TOP` best films of one block of films for each member of one block of members."""
    for batch in batches:
        for k in range(len(batch)):
            members, films = (batch.column(c)[k].values for c in (0, 1))
            ids = np.asarray(films.field("movieId"))
            order = np.argsort(ids)
            ids, base = ids[order], np.asarray(films.field("base"))[order]
            traits = np.asarray(films.field("traits").flatten(), float).reshape(len(ids), -1)[order]
            for at in range(0, len(members), SCORED_MEMBERS):
                some = members.slice(at, SCORED_MEMBERS)
                users, kindness, tastes, rated = some.flatten()
                scores = np.asarray(tastes.flatten(), float).reshape(len(some), -1) @ traits.T + base + np.asarray(kindness)[:, None]
                scores = np.clip(scores, MIN_RATING, MAX_RATING)
                row, column = best_open_films(scores, ids, rated)
                yield pa.RecordBatch.from_arrays([users.take(pa.array(row)), pa.array(ids[column]), pa.array(scores[row, column])], names=["userId", "movieId", "predicted_rating"])


def recommend_films(ratings: DataFrame) -> DataFrame:
    """``userId, rank, movieId, predicted_rating``: the films each member would like best among those they didn't rate.

    A prediction is the mean rating, plus how kindly the member rates and how well the film is liked, plus
    the match of the member's tastes and the film's traits, learned by alternating least squares from
    what the rest leaves unexplained. Members and films are scored in blocks spread over all tasks.
    """
    counted = latest_per_user_film(ratings).select("userId", "movieId", "rating").where("userId is not null")
    members = with_dense_numbers(counted.select("userId").distinct(), "user")
    films = with_dense_numbers(counted.select("movieId").distinct(), "film")
    mean = counted.agg(F.avg("rating")).scalar()
    numbered = join_dealt(join_dealt(counted, members, ["userId"]), films, ["movieId"])
    first = run_table(numbered.select("user", "film", "movieId", (F.col("rating") - mean).alias("left_over")), "deviations").rows
    liking = _deviations(first, "film", "liking")
    second = join_dealt(first, liking, ["film"]).withColumn("left_over", F.col("left_over") - F.col("liking"))
    kindness = _deviations(second, "user", "kindness")
    third = run_table(join_dealt(second, kindness, ["user"]).select("user", "film", (F.col("left_over") - F.col("kindness")).cast("float").alias("left_over")), "unexplained").rows
    als = ALS(rank=RANK, maxIter=PASSES, regParam=REGULARISATION, userCol="user", itemCol="film", ratingCol="left_over", seed=SEED)
    model = als.fit(third)

    tastes = model.userFactors.select(F.col("id").alias("user"), F.col("features").alias("tastes"))
    traits = model.itemFactors.select(F.col("id").alias("film"), F.col("features").alias("traits"))
    rated = first.groupBy("user").agg(F.collect_set("movieId").alias("rated"))
    people = members.join(kindness, "user").join(tastes, "user").join(rated, "user")
    people = people.groupBy(F.floor(F.col("user") / MEMBER_BLOCK).alias("block")).agg(F.collect_list(F.struct("userId", "kindness", "tastes", "rated")).alias("members"))
    shelf = films.join(liking, "film").join(traits, "film").withColumn("base", F.col("liking") + mean)
    shelf = shelf.groupBy(F.floor(F.col("film") / FILM_BLOCK).alias("block")).agg(F.collect_list(F.struct("movieId", "base", "traits")).alias("films"))
    best = people.select("members").crossJoin(shelf.select("films")).mapInArrow(_best_of_block, "userId bigint, movieId bigint, predicted_rating double")
    order = Window.partitionBy("userId").orderBy(F.col("predicted_rating").desc(), "movieId")
    top = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP)
    return top.select("userId", "rank", "movieId", "predicted_rating")


# ---------------------------------------------------------------- jobs over a table folder


def similar_films_job(spark: SparkSession, root: str) -> DataFrame:
    return similar_films(member_ratings(spark, root))


def recommend_films_job(spark: SparkSession, root: str) -> DataFrame:
    return recommend_films(member_ratings(spark, root))
