"""Tests for deobfuscation and toxicity scoring. The insults and their obfuscated forms are synthetic test data."""

import random
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr

from tests.llm.support import by_id, create_documents_df, prose, with_clashing_columns
from tests.support import get_data_folder
from tests.support.compare import assert_rows, collect_rows
from threadmill.llm import deobfuscation, queries
from threadmill.llm.toxicity import TrainingConfig, fit_toxicity, score_toxicity

INSULTS = ["idiot", "stupid", "loser", "fool", "worthless"]
OBFUSCATED_TEXTS = {
    "1d10t": "idiot",
    "you ID!OT!": "you idiot!",
    "s t u p i d": "stupid",
    "5.t.u.p.1.d": "stupid",
    "stuuuupiiid": "stupid",
    "stuupid": "stupid",
    "l0$er": "loser",
    "lo-ser": "loser",
    "f00000l": "fool",
    "w0rth1e55": "worthless",
    "s. t. u. p. i. d": "stupid",
    "s - t - u - p - i - d": "stupid",
    "stu--pid": "stupid",
    "s/t/u/p/i/d": "stupid",
    "st up id": "stupid",
    "s  t  u  p  i  d": "stupid",
    "lo" + "o" * 100_000 + "ser": "loser",
}


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [
        " ".join([prose(i, 60), *rng.sample(INSULTS, 2 * (i % 4 == 0))])
        for i in range(400)
    ]
    label_rows = [(i, int(i % 4 == 0)) for i in range(400)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    return fit_toxicity(
        with_clashing_columns(create_documents_df(spark, [*texts, None, (4, None)])),
        labels(spark, label_rows),
    )


def test_restores_obfuscated_text_and_preserves_plain_text(model):
    plain_texts = [prose(1000, 300), "in 2024, 15 of them", "größe 字 😀", ""]
    restored = model.characters.restore(
        pa.array([*OBFUSCATED_TEXTS, *plain_texts, None])
    )
    assert restored.to_pylist() == [*OBFUSCATED_TEXTS.values(), *plain_texts, ""]


@settings(deadline=None)
@given(st.text("il1o0$ .é", max_size=6))
def test_decoding_finds_minimum_cost_path(model, text):
    def compute_cost(path):
        total = sum(channel_cost for _, channel_cost in path)
        history = 0
        for symbol in (
            "".join(candidate for candidate, _ in path)
            .encode()
            .translate(deobfuscation._SYMBOLS)
        ):
            ngram = history * 32 + symbol
            total = total + (float(model.characters._costs[ngram]) if ngram else 0)
            history = symbol and ngram % 32**3
        return total

    paths = list(product(*deobfuscation._build_lattice(text)))
    decoded = model.characters.decode(text)
    matching_paths = [
        path
        for path in paths
        if "".join(candidate for candidate, _ in path) == f"{decoded} "
    ]
    assert min(map(compute_cost, matching_paths)) == pytest.approx(
        min(map(compute_cost, paths))
    )


def test_obfuscated_and_plain_insults_have_equal_scores(spark, model):
    texts = [
        f"{prose(500, 40)} {word} {prose(501, 40)}"
        for word in [*OBFUSCATED_TEXTS, *OBFUSCATED_TEXTS.values(), "harmless"]
    ]
    scores = [
        row["score"]
        for _, row in sorted(
            by_id(score_toxicity(create_documents_df(spark, texts), model)).items()
        )
    ]
    obfuscated_scores = scores[: len(OBFUSCATED_TEXTS)]
    plain_scores = scores[len(OBFUSCATED_TEXTS) : -1]
    assert (
        obfuscated_scores == plain_scores and min(obfuscated_scores) > 0.3 > scores[-1]
    )


def test_score_increases_with_insult_count_and_long_words_are_decoded(model):
    scores = (
        model.score(pa.array(["fool " * count for count in (1, 4, 5, 9)]))
        .field("score")
        .to_pylist()
    )
    assert scores == sorted(set(scores))
    assert model.characters.restore(pa.array(["b4" * 20_000])).to_pylist() == [
        "ba" * 20_000
    ]


def test_learns_every_word_in_large_toxic_vocabulary(spark):
    words = [
        "".join(letters)
        for letters in product("bdfgkmnprt", "aeiou", "bdfgkmnprt", "aeiou")
    ]
    texts = [*words * 5, *["harmless"] * 25_000]
    label_rows = [
        (doc_id, int(text != "harmless")) for doc_id, text in enumerate(texts)
    ]
    large_vocab_model = fit_toxicity(
        create_documents_df(spark, texts), labels(spark, label_rows)
    )
    assert len(large_vocab_model.cues.hashes) == len(words) + len(
        {word[:3] for word in words}
    )
    *toxic_scores, harmless_score = (
        large_vocab_model.score(pa.array([*words, "harmless"]))
        .field("score")
        .to_pylist()
    )
    assert min(toxic_scores) > 0.3 > harmless_score


def test_handles_edge_case_rows(spark, model):
    long_text = "harmless " * 300_000 + "1d10t"
    docs_df = with_clashing_columns(
        create_documents_df(
            spark, [None, "", long_text, (None, "loser"), (4, "fine"), (4, "fine")]
        )
    )
    predictions_df = score_toxicity(docs_df, model).select(
        "doc_id", (col("score") > 0.3).alias("toxic")
    )
    expected = [(0, False), (1, False), (2, True), (None, True), (4, False), (4, False)]
    assert_rows(
        predictions_df,
        [{"doc_id": doc_id, "toxic": toxic} for doc_id, toxic in expected],
    )
    assert score_toxicity(docs_df.limit(0), model).count() == 0


def test_score_defaults_to_one_quarter_without_training_data(spark):
    docs_df = create_documents_df(spark, ["idiot"])
    for train_df, config in (docs_df.limit(0), TrainingConfig()), (
        docs_df,
        TrainingConfig(max_labelled=0),
    ):
        untrained_model = fit_toxicity(train_df, labels(spark, [(0, 1)]), config)
        assert score_toxicity(docs_df, untrained_model).first().score == pytest.approx(
            0.25
        )


def test_held_out_f1_score(spark):
    data_dir = get_data_folder("sf0.1")
    scores_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    rows = collect_rows(
        scores_df.join(queries.read_table(spark, data_dir, "labels"), "doc_id")
    )
    true_positives = sum(row["toxic"] and row["predicted"] for row in rows)
    assert (
        2 * true_positives / sum(row["toxic"] + row["predicted"] for row in rows) > 0.88
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    data_dir = get_data_folder("sf0.001")
    flipped_label = expr("if(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic)")
    queries.read_table(spark, data_dir, "labels").withColumn(
        "toxic", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    queries.read_table(spark, data_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_rows(
        queries.toxicity_scores(spark, str(tmp_path)),
        collect_rows(queries.toxicity_scores(spark, data_dir)),
    )
