"""Main text of pages without article elements, of broken markup, and samples of many partitions."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelhouse.llm.main_text import blocks, describe, main_text
from reelhouse.llm.sampling import lowest


def page(draw, containers):
    """A made-up page and its article text; all containers are plain ``div`` elements."""
    def words(n):
        return " ".join(draw.choice(["tale", "river", "lamp", "stone", "walks", "under", "bright"]) for _ in range(n))

    body = [words(draw.randint(15, 60)) for _ in range(draw.randint(3, 8))]
    menu = "".join(f"<li><a href='/'>{words(2)}</a></li>" for _ in range(5))
    html = f"<body><div class='{containers[0]}'><ul>{menu}</ul></div><div class='{containers[1]}'>"
    html += "".join(f"<p>{text}</p>" for text in body) + f"</div><div class='{containers[2]}'>{words(4)}</div></body>"
    return html, "\n".join(body)


@pytest.mark.parametrize("containers", [("", "", ""), ("top-menu", "story-text", "footer")])
def test_pages_with_plain_containers_keep_their_text(spark, containers):
    draw = random.Random(2)
    made = [(i, *page(draw, containers)) for i in range(300)]
    pages = spark.createDataFrame(made, "page_id long, html string, wanted string").repartition(16)
    assert main_text(pages).where(F.col("text") == F.col("wanted")).count() > 285


def test_tags_that_are_never_closed_stay_cheap():
    started = time.perf_counter()
    found = blocks("<div class='a b'>x<p>y</p>" * 20_000 + "</article>")
    assert len(found) == 40_000 and set(found[-1].path) == {"<div>", "a", "b", "<p>"}
    assert describe(found[:3]).shape[0] == 3 and time.perf_counter() - started < 10


def test_samples_are_bounded_and_ignore_partitions(spark):
    rows = spark.range(50_000)
    place = F.xxhash64("id")
    found = [{r[0] for r in lowest(rows.repartition(parts), place, 500).collect()} for parts in (3, 40)]
    hashes = rows.select("id", place.alias("h")).toPandas()
    assert found[0] == found[1] == {*hashes["id"].to_numpy()[np.argsort(hashes["h"].to_numpy())][:500]}
    assert lowest(rows.limit(7), place, 500).count() == 7 and lowest(rows.limit(0), place, 5).count() == 0
