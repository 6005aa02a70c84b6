"""The code that types a feed must be small enough for the JVM to compile it."""

from __future__ import annotations

import re

import pytest

from vaultline.operators.staging import typed_with_verdict
from vaultline.sources import feeds as fd

# Methods of 8,000 bytes or more are only ever interpreted.
COMPILED_BYTES = 8000


@pytest.mark.parametrize("feed", fd.FEEDS, ids=lambda feed: feed.stem)
def test_typing_a_feed_is_compiled(spark, small, capsys, feed):
    typed_with_verdict(fd.read_feed(spark, small, feed), feed).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < COMPILED_BYTES
