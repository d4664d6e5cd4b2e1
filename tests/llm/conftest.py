"""Small tables with odd rows, made up for the tests."""

import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, fingerprint string, size int, label int"


def sentence(seed: int, n: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["ta", "ri", "mo", "ne", "lu", "so", "ke"]) for _ in range(rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="session")
def texts() -> list[tuple]:
    """(id, text): nulls, empty and blank texts, repeated rows, copies, one very long text, no id."""
    base = [sentence(i) for i in range(12)]
    return ([(i, t) for i, t in enumerate(base)]
            + [(20, base[0]), (21, base[0].upper()), (22, base[1] + " end"), (22, base[1] + " end"), (23, None), (24, ""), (25, " \t\n"),
               (26, "two words"), (27, sentence(99, 20_000)), (None, base[3]), (None, None), (28, "x" * 30_000), (29, "émoji 🙂 ß İ   ok")])


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", "f", 1, 2) for i, t in texts], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
