"""Scoring through Arrow batches equals calling the scorer directly."""

from __future__ import annotations

import numpy as np
import pytest

from tests import frames
from threadpulse.functions.scorers import LexiconEmotionScorer, LexiconSentimentScorer
from threadpulse.operators import scoring


# Made-up comment texts for the test.
TEXTS = ["This is great, love it", "worst idea, so stupid", "not good", "", "plain words here",
         "GREAT great GREAT not bad"]


def test_lexicon_scorer_counts_and_negates():
    scorer = LexiconSentimentScorer()
    assert scorer.polarity_counts("great, love it") == (2, 0)
    assert scorer.polarity_counts("not good") == (0, 1)
    assert scorer.polarity_counts(None) == (0, 0)


def test_arrow_path_equals_direct_scoring(spark):
    comments = frames.comments(spark, [(f"c{i}", "p", 1, None, None, None, None, t)
                                       for i, t in enumerate(TEXTS)])
    got = {r["comment_id"]: r["logits"] for r in
           scoring.score_texts(comments, LexiconSentimentScorer, batch_size=2).collect()}
    expected = LexiconSentimentScorer()(TEXTS)
    for i, row in enumerate(expected):
        assert got[f"c{i}"] == pytest.approx(list(row))


def test_score_pending_only_touches_backlog_and_rerun_changes_nothing(spark):
    comments = frames.comments(spark, [("a", "p", 1, 0.2, 0.2, 0.6, "positive", "awful"),
                                       ("b", "p", 1, None, None, None, None, "awful")])
    scores = scoring.score_pending(comments, LexiconSentimentScorer)
    assert [r["comment_id"] for r in scores.collect()] == ["b"]
    merged = scoring.merge_scores(comments, scores)
    rows = {r["comment_id"]: r for r in merged.collect()}
    assert rows["a"]["pred_label"] == "positive" and rows["b"]["pred_label"] == "negative"
    assert scoring.score_pending(merged, LexiconSentimentScorer).count() == 0
    probs = [rows["b"][c] for c in ("negative_score", "neutral_score", "positive_score")]
    assert sum(probs) == pytest.approx(1.0)


def test_emotion_columns(spark):
    comments = frames.comments(spark, [("a", "p", 1, None, None, None, None, "so happy, thanks")])
    scorer = LexiconEmotionScorer()
    row = scoring.score_emotions(comments, LexiconEmotionScorer, scorer.labels).first()
    assert set(row.asDict()) == {"comment_id", *scorer.labels}
    assert sum(row[label] for label in scorer.labels) == pytest.approx(1.0)
    assert max(scorer.labels, key=lambda label: row[label]) in {"joy", "gratitude"}
    assert np.isfinite(row["joy"])


def test_column_lexicon_equals_arrow_lexicon(spark, sf0001):
    from threadpulse.sources import tables

    comments = tables.comments(spark, sf0001)
    extra = frames.comments(spark, [(f"x{i}", "p", 1, None, None, None, None, t)
                                    for i, t in enumerate(TEXTS + ["not not good", "Don't hate İt", None])])
    both = comments.unionByName(extra.withColumn("body", extra.body))
    arrow = {r["comment_id"]: r["logits"] for r in
             scoring.score_texts(both, LexiconSentimentScorer).collect()}
    column = {r["comment_id"]: r["logits"] for r in scoring.lexicon_sentiment(both).collect()}
    assert arrow.keys() == column.keys()
    for cid, logits in column.items():
        assert logits == pytest.approx(arrow[cid]), cid


def test_emotion_scores_equal_brute_force_softmax(spark):
    texts = ["so happy, thanks, love it", "angry and sad", "", None, "wow wow surprised"]
    comments = frames.comments(spark, [(f"c{i}", "p", 1, None, None, None, None, t)
                                       for i, t in enumerate(texts)])
    scorer = LexiconEmotionScorer()
    got = {r["comment_id"]: r for r in
           scoring.score_emotions(comments, LexiconEmotionScorer, scorer.labels).collect()}
    logits = scorer(texts)
    expected = np.exp(logits - logits.max(axis=1, keepdims=True))
    expected = expected / expected.sum(axis=1, keepdims=True)
    for i, row in enumerate(expected):
        assert [got[f"c{i}"][label] for label in scorer.labels] == pytest.approx(list(row))


def test_onnx_adapter_windows_cover_the_whole_text(tmp_path):
    from tokenizers import Tokenizer, models, pre_tokenizers, processors

    from threadpulse.functions.scorers import OnnxSentimentScorer

    # a made-up vocabulary, saved with a limit that would cut the text
    tokenizer = Tokenizer(models.WordLevel({f"w{i}": i for i in range(10)} | {"<s>": 10, "</s>": 11}, "<s>"))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.post_processor = processors.TemplateProcessing("<s> $A </s>", special_tokens=[("<s>", 10), ("</s>", 11)])
    tokenizer.enable_truncation(4)
    tokenizer.save(str(tmp_path / "tokenizer.json"))

    scorer = OnnxSentimentScorer("model.onnx", str(tmp_path / "tokenizer.json"), max_tokens=6)
    scorer._load_tokenizer()
    windows = scorer._windows(" ".join(f"w{i}" for i in range(10)))
    assert windows == [[10, 0, 1, 2, 3, 11], [10, 4, 5, 6, 7, 11], [10, 8, 9, 11]]
    assert scorer._windows("") == [[10, 11]]


def test_model_file_gives_what_numpy_gives(spark, scratch_dir):
    """Made-up bodies: empty, null, repeated, beyond the limit, not only ASCII."""
    import os

    import numpy as np

    from threadpulse.functions.model_files import ModelFileScorer, send_model, token_weight_model
    from threadpulse.operators.scoring import rescore_comments

    weights = np.random.default_rng(1).normal(size=(256, 3)) * 20
    path = os.path.join(scratch_dir, "weights.onnx")
    with open(path, "wb") as file:
        file.write(token_weight_model(weights))
    bodies = ["", "same", "same", "ü" * 400, "long " * 5000, None, *(chr(97 + k % 26) * k for k in range(200))]
    comments = frames.comments(spark, [(f"c{k}", "p", 1, 0.1, 0.1, 0.8, "positive", b) for k, b in enumerate(bodies)])
    model = send_model(spark, path)
    for whole in (False, True):
        scorer = ModelFileScorer(model, max_tokens=512, whole_texts=whole)
        found = {r["comment_id"]: r for r in rescore_comments(comments, lambda: scorer).collect()}
        for k, body in enumerate(bodies):
            ids = list((body or "").encode())[: None if whole else 512]
            logits = weights[ids].mean(axis=0) if ids else np.zeros(3)
            expected = np.exp(logits - logits.max()) / np.exp(logits - logits.max()).sum()
            row = found[f"c{k}"]
            scores = row["negative_score"], row["neutral_score"], row["positive_score"]
            assert np.allclose(scores, expected, atol=1e-12) and row["body"] == body and row["author"] == "User"
            assert row["pred_label"] == ("negative", "neutral", "positive")[int(np.argmax(scores))]
