"""Each operator against a plain computation, on small texts made up here, odd rows included."""

from __future__ import annotations

import json
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tillroll.llm import (array_files, components, decontaminate, exact_dedup, factorization, language_model, languages, shingle_join,
                          source_mix, token_counts, tool_calls)

KIND = "doc_id bigint, text string, lang string, source string, n_chars bigint"
VOWELS = {"aa": "aeiou", "bb": "äöü"}


def made_up(seed: int, words: int, lang: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("bdfgklmnprst") + rng.choice(VOWELS[lang]) for _ in range(rng.randint(1, 3))) for _ in range(words))


def edited(text: str, place: int) -> str:
    words = text.split(" ")
    words[place] = "changed"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    base = made_up(1, 80)
    rows = {1: base, 2: base, 3: edited(base, 10), 4: edited(edited(base, 40), 41), 5: made_up(2, 60), 6: None, 7: "", 8: " \n",
            9: "Two words", 10: "two  WORDS", 11: base + " " + made_up(3, 200), 12: made_up(4, 9000), 13: made_up(5, 60, "bb"), 14: "!?"}
    return rows | {20 + k: edited(base, k) for k in range(0, 75, 3)}


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, text, None if k % 7 == 0 else "bb" if k == 13 else "aa", None if k % 5 == 0 else f"s{k % 3}", None) for k, text in texts.items()]
    return spark.createDataFrame(rows, KIND)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], KIND)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())


def similar_by_counting(texts) -> dict[int, tuple[int, int]]:
    """Each text's number of shingles and its group, from the sets of all pairs."""
    sets = {}
    for key, text in texts.items():
        words = words_of(text)
        sets[key] = {tuple(words[k:k + 5]) for k in range(max(len(words) - 5, 0) + 1)} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    group = {key: key for key in texts}
    while any(group[a] != group[b] for a, b in links):
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return {key: (len(sets[key]), group[key]) for key in texts}


def test_similar_groups(docs, texts, nothing):
    found = {row.doc_id: (row.n_shingles, row.component_id) for row in shingle_join.similar_groups(docs).collect()}
    assert found == similar_by_counting(texts)
    assert shingle_join.similar_groups(nothing).count() == 0


def test_similar_groups_that_share_a_passage_with_many_others(spark):
    # 90 edited copies of one text, 60 of another, a chain that links some, and single texts; all hold the same passage.
    passage, first, second = made_up(50, 30), made_up(51, 90), made_up(52, 90)
    texts = {k: f"{passage} {edited(first, k)}" for k in range(90)} | {100 + k: f"{passage} {edited(second, k)}" for k in range(60)}
    texts |= {200 + k: f"{passage} {' '.join(first.split()[k * 12:])} {' '.join(made_up(53, 90).split()[:k * 12])}" for k in range(7)}
    texts |= {300 + k: f"{passage} {made_up(60 + k, 5 + 3 * k)}" for k in range(40)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").repartition(5)
    found = {row.doc_id: (row.n_shingles, row.component_id) for row in shingle_join.similar_groups(docs).collect()}
    assert found == similar_by_counting(texts)


def test_divide_skip_finds_what_counting_finds():
    import numpy as np
    rng = np.random.default_rng(3)
    for _ in range(50):
        query = np.unique(rng.integers(0, 60, 40))
        others = [np.unique(rng.integers(0, 60, rng.integers(1, 60))) for _ in range(30)]
        needs = [int(n) for n in rng.integers(1, 30, 30)]
        expected = [k for k, own in enumerate(others) if len(np.intersect1d(query, own)) >= needs[k]]
        assert sorted(shingle_join.divide_skip(query, others, needs)) == expected


def test_components_of_a_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(1, 30)] + [(100, k) for k in range(101, 140)] + [(5, 5)]
    found = {row.node: row.root for row in components.connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {k: 1 for k in range(1, 31)} | {k: 100 for k in range(100, 140)}


def test_exact_copies(spark, docs, texts, nothing):
    found = {row.doc_id: row for row in exact_dedup.exact_groups(docs).collect()}
    for key, text in texts.items():
        same = [k for k, other in texts.items() if (other or "") == (text or "")]
        assert (found[key].keep_id, found[key].group_size, found[key].kept) == (max(same), len(same), key == max(same))
    assert exact_dedup.exact_groups(nothing).count() == 0
    # Chunks that wrongly share an identifier must not make different texts equal.
    clash = exact_dedup.exact_groups(docs, identify=lambda chunk: F.length(chunk).cast("bigint"))
    assert {row.doc_id: row.kept for row in clash.collect()} == {key: row.kept for key, row in found.items()}


def test_copies_go_however_the_files_are_split(spark, tmp_path):
    rows = [(k, f"text {k // 2 if k < 20 else k}") for k in range(60)]
    spark.createDataFrame(rows, "doc_id bigint, text string").repartition(6, "doc_id").write.parquet(f"{tmp_path}/docs")
    kept = exact_dedup.without_copies(spark.read.parquet(f"{tmp_path}/docs"))
    spark.conf.set("spark.sql.files.minPartitionNum", 1)  # from now on one task reads all files
    spark.conf.set("spark.sql.files.openCostInBytes", 1)
    try:
        assert sorted(row.doc_id for row in kept.collect()) == [*range(1, 20, 2), *range(20, 60)]
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_mix_reaches_targets(spark, nothing):
    rows = [(k, "w " * (k % 7 + 1), None, None if k % 11 == 0 else f"s{k % 4}", None) for k in range(3000)]
    mixed, _ = source_mix.with_copies(spark.createDataFrame(rows, KIND))
    sources = mixed.groupBy("source").agg(F.first("target").alias("target"), F.sum(F.col("copies") * F.col("size")).alias("taken"),
                                          F.first("source_size").alias("size")).collect()
    total = sum(row["size"] for row in sources)
    assert sum(row.target for row in sources) == pytest.approx(1.5 * total)
    for row in sources:
        assert row.target <= 2 * row["size"] and row.taken == pytest.approx(row.target, abs=8)
    assert mixed.agg(F.max("copies")).first()[0] <= 2
    assert source_mix.mixed(nothing).count() == 0


def test_inclusion_odds_set_how_often_documents_are_taken(spark):
    # Half of all words are taken; even documents have three times the odds: 3c / (1 + 3c) + c / (1 + c) = 1 for c = 3 ** -0.5.
    docs = spark.range(8000).selectExpr("id AS doc_id", "'two words' AS text", "'s' AS source")
    preference = F.when(F.col("doc_id") % 2 == 0, 3.0).otherwise(1.0)
    rows, _ = source_mix.with_copies(docs, preference=preference, total_share=0.5)
    shares = {row.even: row.share for row in rows.groupBy((F.col("doc_id") % 2 == 0).alias("even")).agg(F.avg("copies").alias("share")).collect()}
    assert shares == {True: pytest.approx(0.634, abs=0.025), False: pytest.approx(0.366, abs=0.025)}
    # Without a preference longer texts are likelier.
    docs = spark.range(8000).selectExpr("id AS doc_id", "repeat('word ', IF(id % 2 = 0, 1, 100)) AS text", "'s' AS source")
    rows, _ = source_mix.with_copies(docs, total_share=0.5)
    shares = {row.size: row.share for row in rows.groupBy("size").agg(F.avg("copies").alias("share")).collect()}
    assert shares[100] > shares[1] + 0.1


def test_stages_keep_columns_of_any_name(spark, docs, tmp_path):
    names = ["_row", "_source", "_dropped", "_found", "_plan", "_copy", "_PLAN_", "rank", "size"]
    clashing = docs.withColumns({name: F.col("doc_id").cast("string") for name in names})
    spark.createDataFrame([(1, made_up(2, 60))], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES:
        kept = stage(spark, clashing, str(tmp_path))
        assert kept.columns == clashing.columns
        rows = kept.collect()
        assert rows and all(row[name] == str(row.doc_id) for row in rows for name in names)


def test_benchmark_text_is_found_and_located(spark, docs, texts, nothing):
    passage = " ".join(words_of(texts[5])[20:35])
    items = spark.createDataFrame([(1, passage.upper() + "!"), (2, "Two, words?"), (3, None), (4, "...")], "item_id bigint, text string")
    found = {row.doc_id: row.found for row in decontaminate.find_benchmark_text(docs, items).collect()}
    assert {key for key, row in found.items() if row.n_hit} == {5, 9, 10}
    assert found[5].n_hit == 15 and found[5]["items"] == ["1"] and found[10].n_hit == 2
    (span,) = found[5].spans
    assert texts[5][span.start:span.end] == passage
    assert found[6].n_words == found[8].n_words == 0
    assert decontaminate.without_benchmark_text(docs, items).columns == docs.columns
    assert decontaminate.find_benchmark_text(nothing, items).count() == 0
    accents = decontaminate.scan("é—ß Zwei wörter, ja".encode(), decontaminate.build_automaton([("a", "wörter ja")]))
    assert accents[3] == [{"start": 9, "end": 19}]


def test_a_benchmark_in_parts_finds_the_same(spark, docs, texts):
    words = words_of(texts[12])
    # Items that overlap in one document, one longer than a part, and a short one.
    items = [(1, " ".join(words[10:30])), (2, " ".join(words[25:45])), (3, " ".join(words[400:900])), (4, "two words"),
             (5, " ".join(words_of(texts[5])[20:35])), (None, " ".join(words[45:57])), (6, None)]
    table = spark.createDataFrame(items, "item_id bigint, text string")
    assert len(decontaminate.item_parts([(str(k), text) for k, text in items], most=300)) > 5
    whole, parts = ({row.doc_id: row.found for row in decontaminate.find_benchmark_text(docs, table, **limit).collect()}
                    for limit in ({}, {"part_bytes": 300}))
    assert parts == whole
    assert parts[12].n_hit == 547 and parts[12]["items"] == ["1", "2", "3"] and len(parts[12].spans) == 2


def test_pairs_of_words_tell_what_single_words_cannot():
    import numpy as np
    rng = np.random.default_rng(1)
    x = rng.integers(0, 2, (3000, 6)).astype(np.float32)
    y = (x[:, 0] == x[:, 1]).astype(np.float32)  # no single feature tells anything
    bias, weights, vectors = factorization.fit(x, y, steps=400)
    total, squares = x @ vectors, (x * x) @ (vectors * vectors)
    pairs = sum(x[:, a] * x[:, b] * (vectors[a] @ vectors[b]) for a in range(6) for b in range(a))
    assert np.allclose(pairs, factorization.pair_sum(total, squares), atol=1e-3)
    assert ((bias + x @ weights + pairs > 0) == (y > 0)).mean() > 0.95


def test_toxicity_style_scores_on_held_out_texts(spark):
    rows = [(k, made_up(k, 60) + (" nasty" if k % 3 == 0 else ""), int(k % 3 == 0)) for k in range(400)] + [(900, None, None), (901, "", 0)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, label int")
    model = factorization.train(table.select("doc_id", "text"), table.where("doc_id < 300").select("doc_id", "label"), "doc_id", "text", "label")
    found = {row.doc_id: row.score for row in factorization.score(table, model).collect()}
    assert len(found) == 402 and all(0 <= score <= 1 for score in found.values())
    assert all((found[k] >= 0.5) == (k % 3 == 0) for k in range(300, 400))


def test_languages_and_mixtures(spark, nothing):
    train = spark.createDataFrame([(k, made_up(k, 200, lang), lang, None, None) for k in range(20) for lang in VOWELS], KIND)
    names, models = languages.language_models(train)
    given = {1: made_up(50, 80), 2: made_up(51, 80, "bb"), 3: made_up(52, 300) + " " + made_up(53, 150, "bb"), 4: None, 5: "", 6: "12 — !"}
    table = spark.createDataFrame([(k, text, None, None, None) for k, text in given.items()], KIND)
    found = {row.doc_id: row.languages for row in languages.with_languages(table, names, models).collect()}
    assert [found[k].lang for k in range(1, 7)] == ["aa", "bb", "aa", "und", "und", "und"]
    assert set(found[3].shares) == {"aa", "bb"} and set(found[1].shares) == {"aa"}
    names, models = languages.language_models(nothing)
    assert {row.languages.lang for row in languages.with_languages(table, names, models).collect()} == {"und"}


def test_texts_stay_if_no_language_can_be_learnt(docs, texts):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {row.doc_id for row in languages.in_known_language(unlabelled).collect()} == set(texts) - {6, 7, 8, 14}


def test_language_model_probabilities(spark, nothing):
    rng = random.Random(2)
    given = {k: " ".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(0, 9))) for k in range(150)} | {500: None, 501: "A unseen z"}
    table = spark.createDataFrame(list(given.items()), "doc_id bigint, text string")
    model = language_model.train_model(table.where("doc_id < 500"))
    tokens = {k: [*words_of(text), "<end>"] for k, text in given.items()}
    count = Counter(word for k in range(150) for word in tokens[k])
    pairs = Counter(pair for k in range(150) for pair in zip(["<start>", *tokens[k]], tokens[k]))
    before, taken, rest = Counter(w for _, w in pairs), model.word_discounts, model.word_rest

    def alone(word):
        return max(before[word] - taken[min(before[word], 3)], 0) / len(pairs) + rest / (len(count) + 1)

    def chance(context, word):
        follows = [n for (v, _), n in pairs.items() if v == context]
        if not follows:
            return alone(word)
        discount = model.pair_discounts
        left = max(pairs[context, word] - discount[min(pairs[context, word], 3)], 0)
        return (left + sum(discount[min(n, 3)] for n in follows) * alone(word)) / sum(follows)

    assert sum(chance("a", word) for word in [*count, "<other>"]) == pytest.approx(1)
    for row in language_model.score_texts(table, model).collect():
        own = tokens[row.doc_id]
        assert (row.n_tokens, row.n_known) == (len(own), sum(count[word] > 0 for word in own))
        assert row.base_score == pytest.approx(sum(math.log10((count[w] + 1) / (count.total() + len(count) + 1)) for w in own))
        assert row.score == pytest.approx(sum(math.log10(chance(v, w)) for v, w in zip(["<start>", *own], own)))
    assert language_model.score_texts(table, language_model.train_model(nothing)).count() == len(given)


def test_more_arrays_are_mapped_than_files_may_be_open(tmp_path):
    import resource

    import numpy as np
    for k in range(300):
        array_files.write_array(f"file://{tmp_path}", str(k), np.array([k] * (k % 3), np.uint64))
    limits = resource.getrlimit(resource.RLIMIT_NOFILE)
    resource.setrlimit(resource.RLIMIT_NOFILE, (256, limits[1]))
    try:
        arrays = [array_files.map_array(f"file://{tmp_path}", str(k), np.uint64) for k in range(300)]
    finally:
        resource.setrlimit(resource.RLIMIT_NOFILE, limits)
    assert [own.tolist() for own in arrays] == [[k] * (k % 3) for k in range(300)]
    assert array_files.arrow_address("s3a://bucket/folder") == "s3://bucket/folder"


def test_token_totals_follow_changes(spark, tmp_path):
    import base64
    ranks = tmp_path / "bytes.tiktoken"
    ranks.write_bytes(b"\n".join(base64.b64encode(bytes([k])) + b" %d" % k for k in range(256)))  # a token for every byte
    store, kind = str(tmp_path / "store"), "doc_id string, source string, lang string, text string, deleted boolean"
    first = spark.createDataFrame([("a", "s", "en", "four", False), ("b", "s", None, None, False), ("c", "t", "en", "xy", False)], kind)
    second = spark.createDataFrame([("a", "t", "en", "seven77", False), ("c", None, None, None, True), ("zz", None, None, None, True)], kind)
    assert token_counts.commit(store, "one", first, str(ranks)) and token_counts.commit(store, "two", second, str(ranks))
    assert not token_counts.commit(store, "two", second, str(ranks))
    found = {(row.source, row.lang): (row.documents, row.tokens) for row in token_counts.totals(spark, store).collect()}
    assert found == {("t", "en"): (1, 7), ("s", None): (1, 0)}
    # The job stops after its files are written, before the batch is committed.
    third = spark.createDataFrame([("b", "s", None, "12345", False), ("b", "s", None, "12345", False), ("d", "t", "en", "xyz", False)], kind)
    assert token_counts.commit(store, "three", third, str(ranks))
    (tmp_path / "store/totals/batch=three/_SUCCESS").rename(tmp_path / "marker")
    assert {(row.source, row.lang): (row.documents, row.tokens) for row in token_counts.totals(spark, store).collect()} == found
    for applied in (True, False):
        assert token_counts.commit(store, "three", third, str(ranks)) == applied
        found = {(row.source, row.lang): (row.documents, row.tokens) for row in token_counts.totals(spark, store).collect()}
        assert found == {("t", "en"): (2, 10), ("s", None): (1, 5)}
    assert token_counts.commit(store, "empty", third.limit(0), str(ranks))
    assert token_counts.totals(spark, store).count() == 2
    assert token_counts.totals(spark, str(tmp_path / "unused")).count() == 0


def test_tool_calls_are_ordered_linked_and_checked(spark):
    # A made-up chat: b needs a, c and d need each other, e has no result.
    messages = spark.createDataFrame([(1, 0, "user", "Hi"), (1, 1, "assistant", None)], "conv_id int, turn int, role string, text string")
    calls = spark.createDataFrame([(1, 1, "a", "add", '{"y": 2, "x": 1}', []), (1, 1, "b", "add", '{"x": "1"}', ["a"]), (1, 1, "c", "add", '{"x":1}', ["d"]),
                                   (1, 1, "d", "add", '{"x":1}', ["c"]), (1, 1, "e", "add", '{"x":1}', []), (1, 1, None, "add", "{", None)],
                                  "conv_id int, turn int, call_id string, tool string, arguments string, needs array<string>")
    results = spark.createDataFrame([(1, x, "3") for x in "abcdq"], "conv_id int, call_id string, content string")
    schemas = spark.createDataFrame([("add", json.dumps({"type": "object", "required": ["x"], "properties": {"x": {"type": "integer"}}}))], "tool string, schema string")
    rows = sorted(tool_calls.format_chats(messages, calls, results, schemas).collect(), key=lambda row: row.position)
    assert [(row.kind, row.call_id) for row in rows[:7]] == [("message", None)] * 2 + [("call", "a"), ("result", "a"), ("call", "e"), ("call", "b"), ("result", "b")]
    assert rows[2].json == '{"role":"assistant","tool_call":{"arguments":{"x":1,"y":2},"id":"a","name":"add"}}'
    problems = {row.call_id: row.problem for row in rows if row.kind != "message"}
    assert problems == {"a": None, "b": "$.x is not integer", "c": "needs cannot be met", "d": "needs cannot be met", "e": "no result",
                        "q": "no call", None: "no identifier"}


CALLS = "conv_id int, turn int, call_id string, tool string, arguments string, needs array<string>"


def chat(spark, calls, results, schema="{}"):
    """The rows of made-up chats, by position."""
    rows = tool_calls.format_chats(
        spark.createDataFrame([], "conv_id int, turn int, role string, text string"),
        spark.createDataFrame(calls, CALLS), spark.createDataFrame(results, "conv_id int, call_id string, content string"),
        spark.createDataFrame([("add", schema)], "tool string, schema string"))
    return sorted(rows.collect(), key=lambda row: row.position)


def test_calls_that_repeat_an_identifier_are_returned(spark):
    # Made up: every turn calls its first tool "x", once with the very same call and result.
    rows = chat(spark, [(1, turn, "x", "add", "{}", []) for turn in (1, 2, 2, 3)], [(1, "x", text) for text in "abb"])
    assert [(row.kind, row.problem) for row in rows] == [("call", None), ("result", None)] + [("call", "repeated identifier")] * 3 + [
        ("result", "repeated identifier")] * 2
    assert [json.loads(row.json)["content"] for row in rows if row.kind == "result"] == ["a", "b", "b"]


def test_needs_of_later_turns_and_unknown_schema_keywords_are_problems(spark):
    # Made up: a needs the result of the next turn, and b needs a.
    calls = [(1, 1, "a", "add", "{}", ["c"]), (1, 1, "b", "add", "{}", ["a"]), (1, 2, "c", "add", "{}", []), (1, 3, "d", "add", "{}", ["c"])]
    rows = chat(spark, calls, [(1, x, "3") for x in "abcd"])
    assert {row.call_id: row.problem for row in rows} == {"a": "needs cannot be met", "b": "needs cannot be met", "c": None, "d": None}
    rows = chat(spark, [(1, 1, "a", "add", '{"x": 1}', [])], [(1, "a", "3")], '{"properties": {"x": {"type": "integer", "minimum": 5}}}')
    assert {row.problem for row in rows} == {"schema keyword minimum of $.x is not supported"}


@pytest.mark.parametrize(("arguments", "schema", "problem"), [
    ('{"x": "\\ud800"}', "{}", "arguments are not JSON"),
    ('{"x": ' + "[" * 100_000 + "]" * 100_000 + "}", "{}", "arguments are not JSON"),
    (None, "{}", "arguments are not JSON"),
    ("{}", None, "schema is not JSON"),
    ("{}", "{", "schema is not JSON"),
    ("{}", "[]", "schema of $ is not supported"),
    ("{}", '{"type": {}}', "schema keyword type of $ is not supported"),
    ("{}", '{"type": [{}]}', "schema type of $ is not supported"),
    ("{}", '{"required": 1}', "schema keyword required of $ is not supported"),
    ("true", '{"enum": [1]}', "$ is not one of the allowed values"),
    ("1", '{"enum": [true, 1]}', None),
])
def test_faulty_arguments_and_schemas_are_problems(spark, arguments, schema, problem):
    # Made-up calls: half a surrogate pair, nesting beyond any parser, and schemas that are none.
    rows = chat(spark, [(1, 1, "a", "add", arguments, [])], [(1, "a", "3")], schema)
    assert [(row.kind, row.problem) for row in rows] == [("call", problem), ("result", problem)]


def test_one_long_conversation_is_numbered_by_several_tasks(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        turns = spark.range(400).selectExpr("IF(id < 300, 1, NULL) AS conv_id", "int(id) AS turn", "'user' AS role", "string(id) AS text")
        rows = tool_calls.format_chats(turns, spark.createDataFrame([], CALLS), spark.createDataFrame([], "conv_id int, call_id string, content string"),
                                       spark.createDataFrame([], "tool string, schema string")).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len({row.task for row in rows if row.conv_id == 1}) > 1
    assert {(row.conv_id, row.position, json.loads(row.json)["content"]) for row in rows} == {
        (1, k + 1, str(k)) if k < 300 else (None, k - 299, str(k)) for k in range(400)}


def test_pipeline_keeps_clean_documents(spark, docs, nothing, tmp_path):
    folder = str(tmp_path)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, made_up(2, 60))], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    kept = spark.read.parquet(f"{folder}/documents.parquet")
    left = []
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, kept, folder).write.parquet(f"{folder}/{k}")
        kept = spark.read.parquet(f"{folder}/{k}")
        assert kept.columns == docs.columns
        left.append({row.doc_id for row in kept.select("doc_id").collect()})
        assert stage(spark, nothing, folder).count() == 0
    assert left[0] == {row.doc_id for row in docs.collect()} - {6, 7, 8, 14}
    assert left[0] - left[1] == {1} and left[2] == {2, 5, 9, 11, 12, 13} and left[3] == left[2] - {5}
