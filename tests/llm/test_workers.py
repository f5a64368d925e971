from __future__ import annotations

import weakref
from functools import partial

from posewright.llm import packing, queries
from posewright.llm.vocabulary import read_tokenizer
from posewright.llm.workers import get_or_create_state


def test_encoder_is_cached_until_state_key_changes():
    definition = read_tokenizer(queries.PACKING_TOKENIZER)
    encoder_factory = partial(packing._make_encoder, definition)
    encoder_ref = weakref.ref(get_or_create_state(definition, encoder_factory))
    assert get_or_create_state(definition, encoder_factory) is encoder_ref()
    assert get_or_create_state("other work", lambda: encoder_ref() is None)
