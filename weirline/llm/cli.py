"""The command line of the training-data operators: ``python -m weirline.llm <command> --option value ...``."""

from collections.abc import Sequence

from weirline import cli
from weirline.llm import jobs, reports

COMMANDS = [
    jobs.deduplicate,
    jobs.deduplicate_by_minhash,
    jobs.collapse_loops,
    jobs.rearrange_for_infilling,
    jobs.link_similar,
    jobs.fingerprint,
    jobs.encode,
    jobs.pack_sequences,
    jobs.store_tokens,
    jobs.archive_pages,
    reports.near_duplicate_groups,
    reports.quality_verdicts,
    reports.quality_scores,
    reports.toxicity_grades,
    reports.language_model_scores,
    reports.stored_token_checksums,
    reports.packing_plan,
    reports.byte_pair_digests,
    reports.archived_pages,
    reports.infilling_digests,
    reports.minhash_duplicate_groups,
]


def main(arguments: Sequence[str]) -> int:
    """Run one command in a session of its own."""
    return cli.main(["llm", *arguments], COMMANDS)
