"""Vector jobs against brute force, and chats rebuilt from their event logs."""

import numpy as np
from pyspark.sql import functions as F

from quotelens.llm import chat, vector_search
from quotelens.llm.vector_duplicates import linked_vectors
from quotelens.llm.vector_search import nearest_vectors

SCHEMA = "vec_id long, embedding array<double>, score string"


def vector_rows():
    random = np.random.default_rng(3)
    rows = random.normal(size=(300, 12))
    rows[100:160] = rows[0] + 0.2 * random.normal(size=(60, 12))
    rows[160:170] = rows[5]
    odd = [None, [0.0] * 12, [float("nan")] * 12, [None] * 12, [1.0], []]
    return rows, [(i, r.tolist(), "clash") for i, r in enumerate(rows)] + [(1000 + i, v, None) for i, v in enumerate(odd)]


def test_search_finds_the_nearest(spark):
    rows, data = vector_rows()
    found = nearest_vectors(spark.createDataFrame(data, SCHEMA), F.col("vec_id") % 20 == 0, share=1.0).orderBy("query_id", "rank").collect()
    for q in range(0, 300, 20):
        distance = np.sqrt(((rows - rows[q]) ** 2).sum(1))
        distance[q] = np.inf
        best = np.lexsort((np.arange(300), distance))[:10]
        got = [r for r in found if r.query_id == q]
        assert [r.vec_id for r in got] == best.tolist()
        assert [r.score for r in got] == distance[best].tolist()
    assert nearest_vectors(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_search_deals_entries_and_queries_into_blocks(spark, monkeypatch):
    _, data = vector_rows()
    vectors, sizes = spark.createDataFrame(data, SCHEMA), []
    search = lambda: nearest_vectors(vectors, F.lit(True), share=1.0, centroids=1).orderBy("query_id", "rank").collect()
    whole = search()
    monkeypatch.setattr(vector_search, "CELL_BLOCK", 50)
    met = vector_search.met_in_cells

    def watched(*args):
        sizes.extend(r["count"] for r in met(*args).groupBy("block").count().collect())
        return met(*args)

    monkeypatch.setattr(vector_search, "met_in_cells", watched)
    assert search() == whole and len(whole) == 3000
    assert len(sizes) == 36 and max(sizes) < 200


def test_links_between_vectors(spark):
    rows, data = vector_rows()
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    reach = np.linalg.matrix_power(linked.astype(float), 8) > 0
    got = {r.vec_id: r for r in linked_vectors(spark.createDataFrame(data, SCHEMA)).collect()}
    assert len(got) == len(data)
    for i in range(300):
        assert (got[i].n_links, got[i].component_id) == (linked[i].sum() - 1, np.flatnonzero(reach[i])[0])
    assert all(got[1000 + i].n_links == 0 and got[1000 + i].kept for i in range(6))
    assert linked_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_chats_from_events(spark):
    # Chat turns made up for this test; the texts hold control strings on purpose.
    log = [
        (1, 1, 3, "delta", None, "an<|im_end|>swer \\ </s>"),
        (1, 1, 0, "start", "assistant", None),
        (1, 1, 1, "delta", None, "a draft"),
        (1, 1, 2, "regenerate", None, None),
        (1, 1, 4, "delta", None, ", more"),
        (1, 0, 0, "start", "user", "typo"),
        (1, 0, 1, "edit", None, "<\\|question|> [INST]"),
        (2, 0, 0, "start", None, None),
        (3, 0, 0, "unknown", "assistant", "ignored"),
    ]
    events = spark.createDataFrame(log, "conv_id long, turn int, seq int, kind string, role string, text string")
    chats = chat.rendered_chats(chat.final_messages(events))
    text = chat.formatted_text(F.col("segments"))
    rows = {r.conv_id: r for r in chats.select("conv_id", "n_turns", text.alias("all"), chat.trained_text(F.col("segments")).alias("trained")).collect()}
    read = {r.conv_id: [tuple(t) for t in r.turns] for r in chats.select("conv_id", text.alias("all")).select("conv_id", chat.parsed_turns(F.col("all")).alias("turns")).collect()}
    answer = "an<|im_end|>swer \\ </s>, more"
    assert read == {1: [("user", "<\\|question|> [INST]"), ("assistant", answer)], 2: [("", "")], 3: [("assistant", "")]}
    assert rows[1].trained == answer and rows[1].all.count(chat.END) == 2 and "</s>" not in rows[1].all
    assert chat.rendered_chats(chat.final_messages(events.limit(0))).count() == 0
