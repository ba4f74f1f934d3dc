"""The stored search index against a plain scan of the catalogue, after one update and after several."""

import random
import tempfile

from feedlake.operators.catalog import search_contents
from feedlake.operators.search_index import add_to_index, search_with_index
from feedlake.plans.common import tables
from feedlake.plans.maintenance import content_edit_log
from feedlake.plans.search_index import follow_edits
from feedlake.session import checkpoint_root
from tests.builders import article, table
from tests.compare import data_dir

# Terms made up for the test: wildcards alone, escapes, one and two characters, runs between wildcards.
TERMS = ["%", "_", "%_%", "____________________", "a", "é", "ab", "a%b", "_b_", "a\\%b", "\\_", "\\a", "b%%a\\\\", "ab\\", " abc ", "", "xyz",
         "\n", "a_c%bca", "%abc%", "c\\\\b"]


def searched(spark, rows):
    return spark.createDataFrame(rows, "search_id long, query string, category string").selectExpr("*", "0L user_id", "now() ts")


def test_every_kind_of_term_equals_a_plain_scan(spark):
    chance = random.Random(4)

    def text(n):
        return "".join(chance.choice("aabbcé%_\\ \n") for _ in range(n))

    contents = table(spark, "contents", [article(i, chance.choice("xy"), published=i % 7 > 0, **{
        "title": text(chance.randrange(25)), "excerpt": text(9) if i % 3 else None, "author": text(3)}) for i in range(1, 120)])
    terms = TERMS + [text(chance.randint(1, 5)) for _ in range(120)]
    searches = searched(spark, [(i, t, chance.choice([None, None, "x"])) for i, t in enumerate(terms)])
    path = tempfile.mkdtemp(prefix="index-", dir="/tmp")
    add_to_index(contents, path)
    found = search_with_index(spark, path, searches)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, search_contents(contents, searches).collect()))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_several_updates_equal_an_index_built_anew(spark):
    contents, edits, searches = tables(spark, data_dir("odd"), "contents", "content_edits", "searches")
    checkpoint_root(spark)
    middle = edits.approxQuantile("seq", [0.5], 0.01)[0]
    path, none = tempfile.mkdtemp(prefix="index-", dir="/tmp"), contents.select("content_id").limit(0)
    add_to_index(contents, path)
    current = contents
    for part in (edits.filter(f"seq <= {middle}"), edits.filter(f"seq > {middle}")):
        follow_edits(current, part, path)
        current = content_edit_log(current, none, part)["contents"].checkpoint()
    assert sorted(map(tuple, search_with_index(spark, path, searches).collect())) == sorted(
        map(tuple, search_contents(current, searches).collect()))
