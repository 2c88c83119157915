from random import Random

import pytest

from kerbline.llm.queries import load_byte_level_encoder


@pytest.fixture
def random():
    return Random(7)


@pytest.fixture
def encoder():
    return load_byte_level_encoder()
