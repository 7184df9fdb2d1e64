"""Large files read in parts give the hands of a whole read."""

import os
import random

import pytest
from hands_fixtures import GOLDEN

from railbird.operators import hands as H
from railbird.sources.files import read_history_dir
from railbird.sources.histories import read_large_histories


def odd_histories(seed):
    """Made-up files: hands with all kinds of separators, white space and line ends between them."""
    draw = random.Random(seed)
    gaps = ["\n" * n for n in (1, 2, 3, 3, 3, 4, 5, 6, 7, 9)] + ["\n \n\n", "\n\n\n \n\n\n", "\t\n\n\n"]
    hands = [GOLDEN, "x", "short\nhand", "Ünï: folds\n\nstill the same hand"]
    text = "".join(draw.choice(hands) + draw.choice(gaps) for _ in range(40))
    text = draw.choice(["", "﻿", " \n\n\n\n", "\n" * 8]) + text + draw.choice(["", "\n" * 5, " \n\n\n "])
    return draw.choice([text, text.replace("\n", "\r\n"), text.replace("\n", "\r", 9)])


def read_in_parts(spark, directory, size):
    """The parts are read and saved at once, so the small size does not hold for what is read later."""
    settings = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]
    for setting in settings:
        spark.conf.set(setting, size)
    try:
        return read_large_histories(spark, directory)
    finally:
        for setting in settings:
            spark.conf.unset(setting)


@pytest.mark.parametrize("size", [150, 1 << 20])
def test_parts_give_the_hands_of_a_whole_read(spark, tmp_out, size):
    for seed in range(6):
        with open(os.path.join(tmp_out, f"HH $0.25+{seed} (1) 'a%20b'.txt"), "w", newline="") as file:
            file.write(odd_histories(seed)[: 4000 if size == 150 else None])
    with open(os.path.join(tmp_out, "blank.txt"), "w") as file:
        file.write("\n" * 300)
    open(os.path.join(tmp_out, "empty.txt"), "w").close()
    expected = H.split_hands(H.read_histories(read_history_dir(spark, tmp_out))).collect()
    expected = [(r.path, r.hand_idx, r.hand_text.removeprefix("\ufeff")) for r in expected]
    assert len(expected) > 30
    assert sorted(map(tuple, read_in_parts(spark, tmp_out, size).collect())) == sorted(expected)
