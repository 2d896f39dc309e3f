"""Check that hot keys with a third of all rows are salted and results are unchanged, with auto-broadcast disabled."""

import pytest

from tests.llm.texts import document_rows, replace_random_words, prose
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    collect_rows,
    write_export,
)
from wardstar.llm import jobs
from wardstar.llm.corpus import DOCUMENTS, PAGES
from wardstar.operators.skew import HotKeys

TEXTS = [prose(0, 200)] * 70 + [
    replace_random_words(prose(1, 200), 1, seed) for seed in range(70)
]
TEXTS += [prose(seed, 40) for seed in range(2, 70)] + [None, ""]

SALTED_KEYS = {
    jobs.exact_duplicate_groups: {"digest", "content"},
    jobs.near_duplicates: {"text_sha256", "list", "home", "component", "group"},
    jobs.archived_pages: {"sha256", "refers_to"},
}


@pytest.mark.parametrize("job", SALTED_KEYS)
def test_hot_keys_are_salted_without_dropping_rows(
    strained, tmp_path, monkeypatch, job
):
    salted_keys, original_join = set(), HotKeys.join

    def spy_join(hot_keys, *args):
        salted_keys.update([hot_keys.key] if hot_keys.hashes else [])
        return original_join(hot_keys, *args)

    monkeypatch.setattr(HotKeys, "join", spy_join)
    rows = [(i * 89 % 211, text) for i, text in enumerate(TEXTS)]
    pages = [(page_id, f"http://example.com/{page_id}", text) for page_id, text in rows]
    corpus = write_export(tmp_path, {DOCUMENTS: document_rows(rows), PAGES: pages})
    assert_same_rows(
        collect_rows(job(strained, corpus)), run_reference_sql(job, corpus)
    )
    assert salted_keys == SALTED_KEYS[job]
