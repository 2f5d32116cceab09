"""Test that results are unchanged when a task fails partway through and is retried."""

import pytest
from pyspark import TaskContext

from paddock.llm import queries
from paddock.llm.near_duplicates import near_duplicates
from paddock.llm.packing import pack_documents
from paddock.llm.substrings import remove_repeats


def packed(docs):
    return pack_documents(docs, queries.get_word_tokenizer_path())


@pytest.mark.parametrize("operator", [remove_repeats, near_duplicates, packed])
def test_task_retries_do_not_change_results(spark, sample_dir, operator):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch[: len(batch) // 2]
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("this failure is made up for the test")
            yield batch[len(batch) // 2 :]

    docs = queries.load(spark, sample_dir)
    assert sorted(
        operator(docs.mapInArrow(fail_first_attempt, docs.schema)).collect()
    ) == sorted(operator(docs).collect())
