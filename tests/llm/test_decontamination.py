import random

from cinelake.llm.decontamination import contaminated, without_benchmark


def words(rng, n):
    return [f"w{rng.randrange(500)}" for _ in range(n)]


def brute_force(document, item):
    """Most equal words in up to 16 aligned ones, over all alignments; None if too few."""
    a, b, best = (document or "").lower().split(), (item or "").lower().split(), 0
    for shift in range(-len(b), len(a)):
        same = [a[shift + i] == w for i, w in enumerate(b) if 0 <= shift + i < len(a)]
        length = min(16, len(same))
        most = max(sum(same[i : i + length]) for i in range(len(same) - length + 1))
        if most >= 12 or length == len(b) and 16 * most >= 12 * length:
            best = max(best, most)
    return best or None


def test_passages_with_replaced_words(spark):
    rng = random.Random(1)
    items = [words(rng, rng.randint(16, 50)) for _ in range(12)] + [words(rng, 9), words(rng, 3), []]
    docs = [None, "", " ".join(items[0]).upper(), " ".join(items[12]), "x " * 50_000 + "\n".join(items[1])]
    for _ in range(150):
        passage = list(rng.choice(items))
        for _ in range(rng.choice([0, 0, 1, 2, 40])):
            if len(passage) > 9:
                passage[rng.randrange(len(passage))] = "new"
        docs.append(" ".join(words(rng, rng.randint(0, 60)) + passage + words(rng, rng.randint(0, 60))))
    texts = [" ".join(i) for i in items]
    table = spark.createDataFrame([(i, t, 1) for i, t in enumerate(docs)] + [(2, docs[2], 1)], "doc_id long, text string, item_id int").repartition(3)
    benchmark = spark.createDataFrame([*enumerate(texts), (0, texts[0]), (99, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.n_equal for r in contaminated(table, benchmark).collect()}
    expected = {(d, i): n for d, doc in enumerate(docs) for i, item in enumerate(texts) if (n := brute_force(doc, item))}
    assert found == expected
    kept = sorted(r.doc_id for r in without_benchmark(table, benchmark).collect())
    assert kept == [d for d in range(len(docs)) if d not in {d for d, _ in expected}]


def test_quotes_cut_off_and_short_items(spark):
    long, short = [f"q{i}" for i in range(40)], [[f"s{n}x{i}" for i in range(n)] for n in range(1, 10)]
    other = [f"o{i}" for i in range(20)]
    docs = [other + long[:15], long[-15:] + other, long[10:25], long[10:22], long[10:21], other + long[:11]]
    for item in short:
        docs += [item, other + item + other]
        docs += [other + item[:i] + ["new"] + item[i + 1 :] for i in range(len(item))]
        docs += [other + ["new" if k in (i, j) else w for k, w in enumerate(item)] for i in range(len(item)) for j in range(i)]
    texts = [" ".join(i) for i in [long, *short]]
    table = spark.createDataFrame([(i, " ".join(d)) for i, d in enumerate(docs)], "doc_id long, text string")
    found = {(r.doc_id, r.item_id): r.n_equal for r in contaminated(table, spark.createDataFrame([*enumerate(texts)], "item_id long, text string")).collect()}
    assert found == {(d, i): n for d, doc in enumerate(docs) for i, item in enumerate(texts) if (n := brute_force(" ".join(doc), item))}
    assert {d for d, _ in found} >= {0, 1, 2, 3} and not {d for d, _ in found} & {4, 5}


def test_empty_tables(spark):
    docs, items = "doc_id long, text string", "item_id long, text string"
    one = spark.createDataFrame([(1, "a b c d e f g h i j k")], docs)
    assert contaminated(one, spark.createDataFrame([], items)).collect() == []
    assert contaminated(spark.createDataFrame([], docs), spark.createDataFrame([(1, "a b c d e f g h i j k")], items)).collect() == []
