import math
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from landfall.llm import jobs
from landfall.llm.language import identify_languages, train_language_model
from tests.comparing import sorted_tuples
from tests.llm.made_up import EDGE_CASE_TEXTS, random_text
from tests.made_up import read_rows

# Two synthetic languages that have some syllables in common.
SYLLABLES = {"aa": "ka ko ma mo ta tu".split(), "bb": "ka ko zé zi wü xe".split()}
EXAMPLES = [
    (lang, random_text((lang, i), 30, syllables))
    for lang, syllables in SYLLABLES.items()
    for i in range(4)
]
MAX_ENTRIES = 1_000_000


@pytest.fixture(scope="module")
def model(documents):
    langs, texts = zip(*EXAMPLES, (None, "kaka zizi"), ("cc", None), ("cc", "123"))
    return train_language_model(
        documents(texts, lang=langs), longest_ngram=3, max_entries=MAX_ENTRIES
    )


def features(word: str, level: int) -> list[str]:
    padded = f" {word} " if level > 1 else word
    return (
        [padded[start : start + level] for start in range(len(padded) - level + 1)]
        if level
        else [word]
    )


def backoff_scores(text: str, max_entries: int = MAX_ENTRIES) -> dict[str, float]:
    words = {
        lang: " ".join(example for label, example in EXAMPLES if label == lang).split()
        for lang in SYLLABLES
    }
    counts = {
        (lang, level): Counter(
            gram for word in words[lang] for gram in features(word, level)
        )
        for lang in SYLLABLES
        for level in range(4)
    }
    min_prob = min(
        len(counts) / max_entries, *(1 / count.total() for count in counts.values())
    )
    unseen_prob = min_prob / 10
    scores = dict.fromkeys(SYLLABLES, 0.0)
    for word in text.split():
        for level in (0, 3, 2, 1):
            if known := [
                gram
                for gram in features(word, level)
                if any(counts[lang, level][gram] for lang in scores)
            ]:
                for lang in scores:
                    probs = [
                        counts[lang, level][gram] / counts[lang, level].total()
                        or unseen_prob
                        for gram in known
                    ]
                    scores[lang] += sum(map(math.log, probs)) / len(known)
                break
    return scores


@pytest.mark.parametrize(
    "text", ["kako", "koka kaka", "kakakakakama", "qzq", "ozo tiq", "qqq kakoka", "qqq"]
)
def test_scores_match_reference_backoff(model, text):
    expected = backoff_scores(text)
    (lang,), (score,) = model.identify(pa.array([text]))
    margin = abs(expected["aa"] - expected["bb"]) / math.sqrt(len(text.split()))
    assert lang.as_py() == max(expected, key=expected.get)
    assert score == pytest.approx(1 / (1 + math.exp(-margin)), abs=1e-5)


def test_prediction_uses_full_text(model):
    text = (
        random_text(1, 5_000, SYLLABLES["aa"])
        + " "
        + random_text(2, 20_000, SYLLABLES["bb"]).upper()
    )
    assert model.identify(pa.array([text]))[0].to_pylist() == ["bb"]


def test_handles_edge_case_rows(documents, model):
    assert model.languages == ("aa", "bb")
    actual = sorted(
        sorted_tuples(identify_languages(documents(EDGE_CASE_TEXTS), model))
    )
    assert [lang == "und" for _, lang, _ in actual] == [
        not any(map(str.isalpha, text or "")) for text in EDGE_CASE_TEXTS
    ]
    assert all(
        score == 0 if lang == "und" else 0.5 <= score <= 1 for _, lang, score in actual
    )
    duplicates_df = identify_languages(documents(["mamo"] * 3, [7, 7, None]), model)
    assert sorted_tuples(duplicates_df.select("doc_id", "lang_pred")) == [
        (7, "aa"),
        (7, "aa"),
        (None, "aa"),
    ]


def test_untrained_model_predicts_undetermined(documents):
    untrained_model = train_language_model(documents([], lang=[]))
    assert sorted_tuples(identify_languages(documents(["kako"]), untrained_model)) == [
        (0, "und", 0.0)
    ]
    assert identify_languages(documents([]), untrained_model).count() == 0


def test_model_size_respects_max_entries(documents):
    small_model = train_language_model(
        documents([random_text(0, 5000)], lang=["aa"]), max_entries=500
    )
    assert 0 < sum(len(table.features) for table in small_model.tables) <= 500


def test_rare_word_takes_precedence_over_character_ngrams(documents):
    train_df = documents(
        ["kaka koko " * 300, "zizi xexe " * 300 + "kakako"], lang=["aa", "bb"]
    )
    small_model = train_language_model(train_df, max_entries=60)
    assert sorted_tuples(
        identify_languages(documents(["kakako"]), small_model).select("lang_pred")
    ) == [("bb",)]
    assert small_model.identify(pa.array(["kakako", "kokoka", None]))[
        0
    ].to_pylist() == ["bb", "aa", "und"]


@pytest.mark.parametrize("max_entries", [1, 150])
def test_scores_match_reference_backoff_when_features_exceed_max_entries(
    documents, max_entries
):
    langs, examples = zip(*EXAMPLES)
    small_model = train_language_model(
        documents(examples, lang=langs), longest_ngram=3, max_entries=max_entries
    )
    assert sum(len(table.features) for table in small_model.tables) <= max_entries
    words = sorted(set(" ".join(examples).split()))
    texts = [
        *words,
        *(f"q{word[1:]}q" for word in words),
        "ozo tiq ozo",
        "qqq",
        " ".join(words[::9] * 2),
    ]
    ids = [*range(len(texts) + 2), 0, None]
    rows = identify_languages(
        documents([*texts, None, "12", texts[0], texts[0]], ids), small_model
    ).collect()
    assert Counter(row.doc_id for row in rows) == Counter(ids)
    for doc_id, lang, score in rows:
        if (doc_id or 0) >= len(texts):
            assert (lang, score) == ("und", 0)
            continue
        text = texts[doc_id or 0]
        expected = backoff_scores(text, max_entries)
        margin = abs(expected["aa"] - expected["bb"]) / math.sqrt(len(text.split()))
        assert expected[lang] == pytest.approx(max(expected.values()))
        assert score == pytest.approx(1 / (1 + math.exp(-margin)), abs=1e-5)


def test_held_out_accuracy(spark, sample_tables):
    labels = {
        row["doc_id"]: row["lang"] for row in read_rows(sample_tables, "documents")
    }
    predictions = jobs.predict_languages(spark, sample_tables).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        n: zlib.crc32(b"%d" % n) % 4 == 2 for n in labels
    }
    correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(correct) / len(correct) > 0.97
