"""Film identities, title links, list fields, and joins with frequent keys, against plain Python."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cinelake.functions.literals import dict_list_items, is_dict_list
from cinelake.operators.components import component_roots, links_by_shared_value
from cinelake.operators.skew import join_dealt
from cinelake.plans.catalog_lists import list_items, unparsed_fields
from cinelake.plans.identities import film_identities, title_links
from cinelake.sources.tables import CATALOG_COLUMNS
from comparing import norm_rows

CATALOG_DDL = ", ".join(f"{c} string" for c in CATALOG_COLUMNS)


def catalog_of(spark, rows, schema=CATALOG_DDL):
    return spark.createDataFrame([tuple(({"adult": "False"} | r).get(c) for c in schema.replace(" bigint", "").replace(" string", "").split(", ")) for r in rows], schema)


def groups_in_python(pairs):
    """Least reachable id of every id over shared imdb ids, by repeated relabelling."""
    root = {i: i for i, _ in pairs}
    while True:
        least = defaultdict(lambda: 1 << 62)
        for i, imdb in pairs:
            if imdb:
                least[imdb] = min(least[imdb], root[i])
        new = {i: min([root[i], *(least[m] for j, m in pairs if j == i and m)]) for i in root}
        if new == root:
            return root
        root = new


def test_film_identities(spark):
    rng = random.Random(3)
    pairs = [(i, f"tt{n:07d}") for i in range(1, 61) for n in rng.sample(range(60), 1)]
    pairs += [(rng.randint(1, 60), f"tt{rng.randrange(60):07d}") for _ in range(10)]
    rows = [{"id": str(i), "imdb_id": m} for i, m in pairs] + [{"id": "007", "imdb_id": "0"}, {"id": "900", "imdb_id": "0"}, {"id": "901"}, {"id": "9" * 30, "imdb_id": "tt0000001"}]
    rows += [{"id": "902", "imdb_id": "tt0000001", "adult": "True"}, {"id": "x"}, {}, rows[0]]
    roots = groups_in_python([*pairs, (900, None), (901, None), (7, None)])
    sizes, imdb = defaultdict(set), defaultdict(set)
    for i, r in roots.items():
        sizes[r].add(i)
    for i, m in pairs:
        imdb[roots[i]].add(m)
    want = [(i, r, len(sizes[r]), len(imdb[r])) for i, r in roots.items()]
    assert norm_rows(film_identities(catalog_of(spark, rows)).collect()) == norm_rows(want)


def test_long_chain_and_common_value(spark):
    chain = [(i, f"c{j}") for i in range(1001) for j in (i, i + 1)]
    common = [(i, "all") for i in range(5000, 7000)]
    links = links_by_shared_value(spark.createDataFrame(random.Random(1).sample(chain + common, len(chain + common)), "id long, v string"), "id", "v").persist()
    # Never one link per pair, and no member of the common value is tied to all others.
    assert links.count() <= 4000
    assert links.where("b >= 5000").groupBy("b").count().agg({"count": "max"}).first()[0] < 1000
    found = {r["node"]: r["root"] for r in component_roots(links).collect()}
    assert found == {i: 0 for i in range(1, 1001)} | {i: 5000 for i in range(5001, 7000)}


def test_join_with_a_frequent_key(spark):
    large = spark.createDataFrame([(1, i) for i in range(300)] + [(k, k) for k in range(2, 40)] + [(None, 5)], "k int, x int")
    small = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (3, None), (None, "n")], "k int, y string")
    for how in ("inner", "left"):
        assert norm_rows(join_dealt(large, small, ["k"], how).collect()) == norm_rows(large.join(small, "k", how).collect())
    assert join_dealt(large.limit(0), small, ["k"]).collect() == []


def test_title_links(spark):
    def record(i, title, year, link=None, **more):
        import json

        return i, json.dumps({"title": title, "Directed by": "Ann", "imdb_link": f"https://x/tt{link:07d}/" if link else "none", "Release date": str(year)} | more)

    records = spark.createDataFrame(
        [
            record(0, "  The  Storm", 2001, 11, French="L'Orage"),
            record(1, "Known", 2001, 12),
            record(2, "Other Name", 2001, 13, **{"Original title": ["Nom", "Zwei"]}),
            record(3, "No partner", 1990, 14),
        ],
        "ordinal long, record string",
    )
    films = [
        {"id": "1", "imdb_id": "tt0000099", "title": "the storm ", "original_title": "l'orage", "release_date": "2001-05-05"},
        {"id": "1", "imdb_id": "tt0000099", "title": "the storm ", "original_title": "l'orage", "release_date": "2001-05-05"},
        {"id": "2", "title": "x", "original_title": "ZWEI", "release_date": "2001-01-01", "budget": "junk"},
        {"id": "3", "title": "The Storm", "release_date": "2002-01-01"},
        {"id": "4", "imdb_id": "tt0000012", "title": "Known", "release_date": "2001-01-01"},
        {"id": "5", "title": "other name", "release_date": "2001-12-31"},
        {"id": "6", "title": "The Storm", "release_date": "soon"},
        {"id": "7", "title": "", "release_date": "1990-01-01"},
    ]
    assert sorted(map(tuple, title_links(records, catalog_of(spark, films)).collect())) == [(0, 1, 1), (2, 2, 2), (2, 5, 2)]


# ---------------------------------------------------------------- texts of lists of dicts


class Reader:
    """A plain reader of the same texts, one character at a time; ``None`` values are the text ``None`` unquoted."""

    def __init__(self, text):
        self.text, self.at = text, 0

    def space(self):
        while self.at < len(self.text) and (self.text[self.at].isspace()):
            self.at += 1

    def take(self, token):
        self.space()
        if not self.text.startswith(token, self.at):
            raise ValueError(token)
        self.at += len(token)

    def peek(self):
        self.space()
        return self.text[self.at : self.at + 1]

    def string(self):
        quote = self.peek()
        if quote not in ("'", '"'):
            raise ValueError("string")
        self.at += 1
        out = ""
        while self.text[self.at] != quote:
            if self.text[self.at] == "\\":
                after = self.text[self.at + 1]
                out += after if after in "'\"\\" else "\\" + after
                self.at += 2
            else:
                out += self.text[self.at]
                self.at += 1
        self.at += 1
        return out

    def value(self):
        if self.peek() in ("'", '"'):
            return self.string()
        for word in ("None", "True", "False"):
            if self.text.startswith(word, self.at):
                self.at += len(word)
                return None if word == "None" else word
        start = self.at
        if self.peek() == "-":
            self.at += 1
        for part in range(2):
            digits = self.at
            while self.text[self.at : self.at + 1] in tuple("0123456789"):
                self.at += 1
            if digits == self.at:
                raise ValueError("number")
            if part or self.text[self.at : self.at + 1] != "." or self.text[self.at + 1 : self.at + 2] not in tuple("0123456789"):
                break
            self.at += 1
        return self.text[start : self.at]

    def several(self, opening, item, closing):
        self.take(opening)
        out = []
        if self.peek() != closing:
            out.append(item())
            while self.peek() == ",":
                self.take(",")
                out.append(item())
        self.take(closing)
        return out

    def pair(self):
        key = self.string()
        self.take(":")
        self.space()
        return key, self.value()

    def whole(self):
        try:
            out = self.several("[", lambda: self.several("{", self.pair, "}"), "]")
            self.space()
            return out if self.at == len(self.text) else "bad"
        except (ValueError, IndexError):
            return "bad"


def made_up_texts(n):
    """Lists of dicts, half of them damaged in one or two places."""
    rng = random.Random(11)
    space = lambda: rng.choice(["", "", " ", "\n", " \t"])
    for i in range(n):
        def string():
            q = rng.choice("'\"")
            return q + "".join(rng.choice(["a", "Ü", "語", "{", "]", ",", " ", ":", "\\" + q, "\\\\", "\\n", "'" if q == '"' else '"', "🎬"]) for _ in range(rng.randint(0, 6))) + q
        value = lambda: rng.choice([string(), string(), "None", "True", "12", "-3.50"])
        pair = lambda: f"{string()}{space()}:{space()}{value()}"
        item = lambda: "{" + space() + f"{space()},{space()}".join(pair() for _ in range(rng.randint(0, 3))) + space() + "}"
        text = space() + "[" + space() + f"{space()},{space()}".join(item() for _ in range(rng.randint(0, 4))) + space() + "]" + space()
        for _ in range(rng.choice([0, 0, 1, 2])):
            cut = rng.randrange(len(text) + 1)
            text = text[:cut] + rng.choice(["", "'", ",", "}", "null", "\\", "."]) + text[cut + rng.randint(0, 1) :]
        yield text


def test_dict_lists_like_a_plain_reader(spark):
    odd = ["", "[]", " [ ] ", "[{}]", "[{},]", "[1]", "null", "{}", "[{'a': null}]", "[{'a': .5}]", "[{'a': 5.}]", "[{'a': +5}]", "[{'a': Nonesuch}]", "[{a: 1}]", "[{'a': 1 'b': 2}]", "[[]]"]
    long = "[" + ", ".join("{'id': %d, 'name': \"%s\"}" % (i, "n\\\\" * 40) for i in range(20_000)) + "]"
    texts = [*odd, *made_up_texts(1500), long, long[:-1], "[{'a': '" + "x" * 2_000_000 + "'}]"]
    df = spark.createDataFrame(list(enumerate(texts)), "i long, text string").select("i", is_dict_list(F.col("text")).alias("ok"), dict_list_items(F.col("text")).alias("items"))
    found = {r["i"]: [[tuple(p) for p in item] for item in r["items"]] if r["ok"] else "bad" for r in df.collect()}
    wrong = [(text, found[i]) for i, text in enumerate(texts) if found[i] != Reader(text).whole()]
    assert wrong == []
    assert sum(found[i] == "bad" for i in found) > 200


def test_catalog_lists(spark):
    row = {"id": "1", "imdb_id": "tt1", "genres": "[{'id': 18, 'name': 'Drama'}, {'name': None, 'id': 7, 'id': 8}]", "production_countries": '[{"iso_3166_1": "FR", "name": "C\\"te"}]', "spoken_languages": "[]"}
    bad = {"id": "2", "genres": "Drama", "production_companies": "", "production_countries": "x", "spoken_languages": "[{'iso_639_1': 'en'}]"}
    catalog = catalog_of(spark, [row, row, bad, row | {"adult": "True"}])
    once = [("1", "tt1", "genres", 0, "18", "Drama"), ("1", "tt1", "genres", 1, "8", None), ("1", "tt1", "production_countries", 0, "FR", 'C"te')]
    assert norm_rows(list_items(catalog).collect()) == norm_rows([*once, *once, ("2", None, "spoken_languages", 0, "en", None)])
    delivered = catalog_of(spark, [bad | {"delivery_id": 4}, bad | {"delivery_id": 4, "adult": None}], f"delivery_id bigint, {CATALOG_DDL}")
    assert norm_rows(unparsed_fields(delivered).collect()) == norm_rows([(4, "2", "genres", "Drama"), (4, "2", "production_companies", "")] * 2)


@pytest.mark.parametrize("job", [film_identities, list_items])
def test_empty_catalog(spark, job):
    assert job(catalog_of(spark, [])).collect() == []
