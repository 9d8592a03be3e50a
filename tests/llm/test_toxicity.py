"""Tests for toxicity features and held-out accuracy. All abusive text is synthetic."""

from random import Random

import pyarrow as pa
import pytest

from rotorwatch.llm.toxicity import ToxicityModel, train_toxicity
from rotorwatch.llm.toxicity_features import FEATURES, dense_features
from tests.llm.samples import (
    SYLLABLES,
    documents,
    sort_rows,
    make_edge_case_rows,
    words,
)
from tests.support import table, collect_sorted_tuples

LABEL_SCHEMA = "doc_id LONG, toxic INT"


def extract_feature_dicts(*texts: str) -> list[dict]:
    return [
        dict(zip(FEATURES, row))
        for row in dense_features(pa.array(texts), {}).to_pylist()
    ]


def test_features_capture_obfuscation_and_second_person_targeting():
    obfuscated, targeted, pronoun_only, insult_only, empty = extract_feature_dicts(
        "1d10t, s.t.u.p.i.d looooser fine",
        "YOU utter idiot!!",
        "thank you",
        "idiot",
        "",
    )
    assert obfuscated["insult_rate"] == obfuscated["obfuscation_rate"] == 0.75
    assert targeted["second_person_proximity"] == 0.5
    assert targeted["capitals_rate"] == 1 / 3 and targeted["exclamation_rate"] == 2 / 3
    assert (
        pronoun_only["second_person_rate"] == 0.5
        and insult_only["second_person_proximity"] == 0
    )
    assert not any(empty.values())


def test_detects_lexicon_and_learned_abuse_in_held_out_texts(spark, tmp_path):
    rng, rows, toxic_ids = Random(1), [], set()
    for doc_id in range(700):
        text = words(rng, rng.randint(10, 120))
        if rng.random() < 0.2:
            toxic_ids.add(doc_id)
            abusive_terms = rng.choice(
                [["idiot", "m0ron"], [f"grrx{suffix}" for suffix in SYLLABLES]]
            )
            text += rng.choices(abusive_terms, k=3)
        rows.append((doc_id, " ".join(text)))
    labels = [(n, int(n in toxic_ids)) for n in range(500)] + [
        (7, None),
        (None, 1),
        (-1, 1),
        (8, 5),
    ]
    docs = documents(spark, rows + make_edge_case_rows())
    model = train_toxicity(
        docs, table(spark, LABEL_SCHEMA, labels), max_training_rows=450, trees=5
    )

    scores = collect_sorted_tuples(model.score(docs))
    assert len(scores) == docs.count() and all(0 <= score <= 1 for _, score in scores)
    assert {doc_id for doc_id, score in scores if score >= 0.5} == toxic_ids

    model.save(spark, str(tmp_path))
    clean_df = ToxicityModel.load(spark, str(tmp_path)).drop_toxic(docs)
    assert clean_df.columns == docs.columns
    expected = [row for row in rows + make_edge_case_rows() if row[0] not in toxic_ids]
    assert collect_sorted_tuples(clean_df, "doc_id", "text") == sort_rows(expected)


@pytest.mark.parametrize(
    "labels, score", [([], 0.0), ([(1, 0)], 0.0), ([(1, 1), (1, 0)], 1.0)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    docs = documents(spark, [(1, "some text"), (2, None)])
    model = train_toxicity(docs, table(spark, LABEL_SCHEMA, labels))
    assert collect_sorted_tuples(model.score(docs)) == [(1, score), (2, score)]
    assert model.score(documents(spark, [])).count() == 0
