"""Money, date and duration parsing against a plain-Python statement of the same rules.

The Python versions below restate the rules with the ``re`` module, one text at a
time, and are compared with the Spark jobs on every text of the test tables.
"""

import datetime as dt
import json
import os
import re

import pytest

from cinelake.plans import wiki as W

MONTHS = "January|February|March|April|May|June|July|August|September|October|November|December"
SCALED = r"\$\s*\d+\.?\d*\s*[mb]illi?on"
GROUPED = r"\$\s*\d{1,3}(?:[,.]\d{3})+(?!\s[mb]illion)"


def money(text, budget):
    t = re.sub(r"\$.*[-—–](?![a-z])", "$", text)
    if budget:
        t = re.sub(r"\[\d+\]\s*", "", t)
    m = re.search(f"({SCALED}|{GROUPED})", t, flags=re.IGNORECASE)
    if not m:
        return None
    s = m.group(1)
    if re.fullmatch(SCALED, s, flags=re.IGNORECASE):
        number = float(re.match(r"\$\s*(\d+\.?\d*)", s).group(1))
        return number * (1e9 if re.search(r"billi?on$", s, flags=re.IGNORECASE) else 1e6)
    try:
        return float(re.sub(r"[$,\s]", "", s))
    except ValueError:
        return None


def release(text):
    forms = [
        rf"(?:{MONTHS})\s[123]\d,\s\d{{4}}",
        r"\d{4}.[01]\d.[123]\d",
        rf"(?:{MONTHS})\s\d{{4}}",
        r"\d{4}",
    ]
    m = re.search("(" + "|".join(forms) + ")", text)
    if not m:
        return None
    s = m.group(1)
    names = MONTHS.split("|")
    if re.fullmatch(forms[0], s):
        month = names.index(s.split()[0]) + 1
        day = int(re.search(r"\s([123]\d),", s).group(1))
        year = int(s[-4:])
    elif re.fullmatch(forms[1], s):
        year, month, day = int(s[0:4]), int(s[5:7]), int(s[8:10])
    elif re.fullmatch(forms[2], s):
        year, month, day = int(s[-4:]), names.index(s.split()[0]) + 1, 1
    else:
        year, month, day = int(s), 1, 1
    if not 1678 <= year <= 2261:
        return None
    try:
        return dt.date(year, month, day)
    except ValueError:
        return None


def minutes(text):
    m = re.search(r"(\d+)\s*ho?u?r?s?\s*(\d*)|(\d+)\s*m", text)
    if not m:
        return 0.0
    g = [float(x) if x else 0.0 for x in m.groups()]
    return g[2] if g[2] != 0 else g[0] * 60 + g[1]


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_parsers_agree_with_python_rules(spark, data_root, folder):
    records = W.wiki_records(spark, os.path.join(data_root, folder))
    for r in W.budgets(records).collect():
        want = money(r["budget_text"], True)
        assert r["budget"] == pytest.approx(want) if want is not None else r["budget"] is None, r["budget_text"]
    for r in W.box_office(records).collect():
        want = money(r["box_office_text"], False)
        assert r["box_office"] == pytest.approx(want) if want is not None else r["box_office"] is None, r[
            "box_office_text"]
    for r in W.release_dates(records).collect():
        assert r["release_date"] == release(r["release_text"]), r["release_text"]
    for r in W.running_times(records).collect():
        assert r["running_time"] == minutes(r["running_time_text"]), r["running_time_text"]


def joined(value):
    if isinstance(value, list):
        return " ".join(x if isinstance(x, str) else json.dumps(x) for x in value if x is not None)
    if isinstance(value, str):
        return value
    return None if value is None else json.dumps(value)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_text_fields_follow_records(spark, data_root, folder):
    records = W.wiki_records(spark, os.path.join(data_root, folder))
    kept = {r["ordinal"] for r in W.deduplicated_records(records).collect()}
    raw = {r["ordinal"]: json.loads(r["record"]) for r in records.collect() if r["ordinal"] in kept}
    got = {(r["ordinal"], r["key"]): r["text"] for r in W.text_fields(records).collect()}
    for ordinal, obj in raw.items():
        budget = joined(obj.get("Budget"))
        if budget is not None and not isinstance(obj.get("Budget"), dict):
            assert got[(ordinal, "Budget")] == budget
