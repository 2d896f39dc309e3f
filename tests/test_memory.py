import mmap
from pathlib import Path

from wardstar.memory import release_unused_memory, trim_jvm_native_heap


def resident_bytes():
    return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE


def test_releases_freed_memory_from_fragmented_heap(spark):
    blocks = [bytearray(b"x") * 50_000 for _ in range(2001)]
    live_blocks = blocks[::100]
    del blocks
    rss_before = resident_bytes()
    release_unused_memory(spark)
    assert resident_bytes() < rss_before - 50_000_000
    assert all(block == b"x" * 50_000 for block in live_blocks)


def test_trims_jvm_native_heap(spark):
    assert trim_jvm_native_heap(spark).startswith("Trim native heap")
