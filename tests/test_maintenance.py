"""Upkeep of the scored archive: scoring it again with another lexicon."""

import os
from collections import Counter

import pytest
from commentpulse.plans import batch, maintenance


def contents(spark, root):
    return Counter(map(tuple, maintenance.read_versioned(spark, root).collect()))


def test_an_empty_archive(spark, odd_tables, scratch):
    assert maintenance.rescore_archive(spark, scratch, batch.load_lexicon(spark, odd_tables)).count() == 0
