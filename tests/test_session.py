"""Session sizing and the command line: shuffle partitions follow the expected shuffle
volume, and the command line offers every job."""

from __future__ import annotations

from claimsmith import __main__ as cli
from claimsmith import runs
from claimsmith.session import partitions_for


def test_partitions_for_sizes_shuffles_to_the_target():
    assert partitions_for(0) == 200
    assert partitions_for(100 * 1024 ** 4) == 100 * 1024 ** 4 // (128 * 1024 ** 2)
    assert partitions_for(10 * 1024 ** 3, minimum=1) == 80
    assert partitions_for(10 * 1024 ** 3 + 1, minimum=1) == 81


def test_command_line_lists_every_job(capsys):
    cli.main(["--list"])
    listed = capsys.readouterr().out.split()
    assert listed == sorted(cli.jobs())
    assert "payer_metrics" in listed and all(callable(getattr(runs, n)) for n in listed)
