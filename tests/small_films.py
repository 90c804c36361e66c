"""A few made-up films, catalog rows and ratings, small enough to work out every job's answer by hand."""

import json
import os

from cinelake.sources.tables import CATALOG_COLUMNS


def link(n):
    return f"https://www.imdb.com/title/tt{n:07d}/"


# In file order. Film 2 is spelled otherwise in the catalog, 3 is a wrong match by its dates, 4 has no catalog row, 6 was scraped twice, the last has no readable link.
RECORDS = [
    {"title": "One", "imdb_link": link(1), "Directed by": "Ann", "Budget": "$2 million", "Box office": "$1,000,000", "Release date": "May 12, 2001", "Running time": "100 minutes", "Language": "English"},
    {"title": "Two", "imdb_link": link(2), "Director": ["Ann", "Bob"], "Budget": "unknown", "Release date": "2002", "Running time": "two hours", "Language": ["English", "French"]},
    {"title": "Three", "imdb_link": link(3), "Directed by": "Cy", "Release date": "June 10, 1999", "Language": "English"},
    {"title": "Four", "imdb_link": link(4), "Directed by": "Cy", "Release date": "long ago", "Running time": "1 hour 30 min"},
    {"title": "Six", "imdb_link": link(6), "Directed by": "Di", "Budget": "$3,000,000", "Language": None},
    {"title": "Six again", "imdb_link": link(6), "Directed by": "Di"},
    {"title": "Lost", "imdb_link": "https://example.org/none", "Directed by": "Di"},
    {"title": "A series", "imdb_link": link(7), "Directed by": "Di", "No. of episodes": "10"},
]


def catalog_row(id, n, title, date, budget="0", revenue="0", runtime="0", language="en", adult="False"):
    row = dict.fromkeys(CATALOG_COLUMNS) | {"id": id, "imdb_id": f"tt{n:07d}", "title": title, "release_date": date, "budget": budget, "revenue": revenue, "runtime": runtime}
    return row | {"original_language": language, "adult": adult, "popularity": "1.5", "video": "False", "original_title": title}


CATALOG = [
    catalog_row("10", 1, "One", "2001-05-12", budget="2000000", revenue="900000.0", runtime="100.0"),
    catalog_row("20", 2, "Deux", "2002-01-01", runtime="95.0", language="fr"),
    catalog_row("30", 3, "Three", "1950-01-01"),
    catalog_row("50", 5, "Five", "2010-01-01"),
    catalog_row("60", 6, "Six", "1998-03-04", language=None),
    catalog_row("70", 8, "Hidden", "2010-01-01", adult="True"),
]

JANUARY, MARCH = 978_307_200, 983_404_800  # the first days of these months of 2001, UTC
RATINGS = [(1, 10, 4.0, JANUARY), (1, 10, 4.0, JANUARY), (2, 10, 2.0, JANUARY + 86400), (1, 60, 5.0, MARCH), (3, 99, 1.0, MARCH + 5), (3, None, 3.0, MARCH), (4, 10, None, MARCH)]


def write_tables(spark, root):
    spark.createDataFrame([(i, json.dumps(r)) for i, r in enumerate(RECORDS)], "ordinal long, record string").write.parquet(os.path.join(root, "wiki_records.parquet"))
    columns = ", ".join(f"`{c}` string" for c in CATALOG_COLUMNS)
    spark.createDataFrame([tuple(r[c] for c in CATALOG_COLUMNS) for r in CATALOG], columns).write.parquet(os.path.join(root, "film_catalog.parquet"))
    spark.createDataFrame(RATINGS, "userId long, movieId long, rating double, timestamp long").write.parquet(os.path.join(root, "user_ratings.parquet"))
