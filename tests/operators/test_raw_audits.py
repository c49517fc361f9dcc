from pyspark.sql import functions as F

from driftload.functions.aggregates import multiset_hash
from driftload.operators import duplicate_files
from driftload.operators.evolution import read_changesets
from driftload.operators.proposals import propose_changesets
from driftload.schema import FEED_SCHEMA, build_schema, plan_change
from tests.feed import Upload, line, values


def test_checksum_collision_does_not_mark_files_as_duplicates(archive, monkeypatch):
    def hash_with_initial_collision(seed, text):
        return multiset_hash(F.when(seed > 0, text))

    monkeypatch.setattr(duplicate_files, "multiset_hash", hash_with_initial_collision)
    files = archive(*[Upload(lines, list(lines)) for lines in ("aab", "ba a", "abb")])
    groups = values(
        duplicate_files.find_duplicate_files(files), "file_id", "original_file_id"
    )
    assert groups == [(1, 1), (2, 1), (3, 3)]


def test_proposed_changeset_is_valid_and_matches_header_columns(archive):
    files = archive(
        Upload("as declared", [line("a")]),
        Upload("another feed", ["1"], "price"),
        Upload(
            "drifted", ["a,1,2024-01-01,2", "b,1.5,,3"], "video_title,spend,aired,views"
        ),
    )
    (proposal,) = read_changesets(propose_changesets(files, FEED_SCHEMA))
    assert proposal.changeset_id == 3
    assert plan_change(FEED_SCHEMA, proposal.steps).schema == build_schema(
        video_title="StringType", spend="DoubleType", aired="DateType", views="LongType"
    )
