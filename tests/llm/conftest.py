from pathlib import Path

import numpy as np
import pytest

from hearthroll.llm.queries import SENTENCEPIECE_MODEL_FILE, resolve_tokenizer_path
from hearthroll.llm.vocabulary import to_unigram_scores


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def piece_model():
    return resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)


@pytest.fixture(scope="session")
def unigram_model(piece_model):
    """Return a factory for serialized unigram models that the sentencepiece library can run as a reference.

    Models use the public vocabulary by default, or the given synthetic pieces and scores, with optional byte fallback.
    """
    model_pb2 = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")

    def build_model(scores=None, byte_fallback=True):
        model = model_pb2.ModelProto.FromString(Path(piece_model).read_bytes())
        model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
        model.trainer_spec.byte_fallback = byte_fallback
        pieces = [piece for piece in model.pieces if piece.type == piece.NORMAL]
        if scores is None:
            for piece, score in zip(
                pieces, to_unigram_scores(np.array([piece.score for piece in pieces]))
            ):
                piece.score = score
        else:
            del model.pieces[
                len(model.pieces) - len(pieces) - (0 if byte_fallback else 256) :
            ]
            for piece, score in scores.items():
                model.pieces.add(piece=piece, score=score)
        return model.SerializeToString()

    return build_model
