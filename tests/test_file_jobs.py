"""End-to-end tests of the file-to-file jobs, run through the CLI."""

from __future__ import annotations

import pytest

from tallyhouse.cli import main
from tests.support import write_files, read_output_lines

EVENT_TAGS = ["<Event>", "</Event>", "EventID"]


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Run a command on the given files and return its output lines and stdout tokens."""

    def run_command(
        command: str, files: dict[str, str], *args: str
    ) -> tuple[list[str], list[str]]:
        status = main(
            [command, write_files(tmp_path / "in", files), f"{tmp_path}/out", *args]
        )
        assert status == 0 and (tmp_path / "out/_SUCCESS").exists()
        return read_output_lines(tmp_path / "out"), capsys.readouterr().out.split()

    return run_command


def test_sales_totals_ignore_case_and_count_rejected_lines(run):
    sales = [
        apply_case(f"10/10/2014\t{shop}\t{category}\t716,12")
        for shop in ("Shop2", "Shop1")
        for category in ("Drinks", "Chips")
        for apply_case in (str, str.lower)
    ]
    rejects = [
        "10/10/2014 till offline",
        "10/10/2014\tShop1\tDrinks\ttest",
        "d\ts\tc\t",
    ]
    lines, counters = run(
        "sales-totals", {"a": "\n".join(sales), "b": "\n".join(rejects)}
    )
    assert lines == [
        f"shop{number}\t{{{{chips:1432.24}},{{drinks:1432.24}}}}" for number in (1, 2)
    ]
    assert counters == ["ACCEPTED=8", "BAD_LINE=2", "MAP_EXCEPTION=1"]


@pytest.mark.parametrize(
    ("options", "report"),
    [
        ([], "{{:-0.5},{big:1.0E7},{nan:NaN}}"),
        (["--exact"], "{{:-0.50},{big:10000000.00}}"),
    ],
)
def test_sales_totals_in_double_and_exact_decimal_modes(run, options, report):
    lines, _ = run(
        "sales-totals", {"a": "\t\t\t-,5\t\n\t\tbig\t1e7\n\t\tnan\tNaN"}, *options
    )
    assert lines == [f"\t{report}"]


def test_word_counts_are_sorted_across_all_part_files(run, as_on_a_cluster, tmp_path):
    words = [
        f"{prefix}{number}"
        for prefix in ("a", "B", "é", "～", "😀")
        for number in range(40)
    ]
    lines, _ = run("word-count", {"a": " ".join(words), "b": "\t".join(words)})
    assert lines == [f"{word}\t2" for word in sorted(words, key=str.encode)]
    assert len(list(tmp_path.glob("out/part-*"))) > 1


@pytest.mark.parametrize(
    ("words", "expected"),
    [("alnum", ["(,2)", "(42,1)", "(R2D2,2)"]), ("alpha", ["(,2)", "(RD,2)"])],
)
def test_normalized_word_counts(run, words, expected):
    lines, _ = run("word-count", {"a": "R2-D2 42\n\n r2d2!\n  \n"}, "--words", words)
    assert sorted(lines) == expected


def test_inverted_index_merges_same_named_files_and_matches_stop_words_verbatim(
    run, tmp_path
):
    write_files(tmp_path, {"stop": "the\nDog\nthe\n"})
    files = {"x/a.txt": "The cat, the CAT", "y/a.txt": "cat", "x/b c.txt": "dog cat"}
    lines, counters = run("inverted-index", files, "--stop-list", f"{tmp_path}/stop")
    assert lines == ["cat\t{{a.txt:3},{b c.txt:1}}", "dog\t{{b c.txt:1}}"]
    assert counters == ["COUNTED=5", "SKIPPED=2", "WORDS_LOADED=3"]


def test_max_postings_splits_long_posting_list_across_lines(run):
    lines, _ = run("inverted-index", dict.fromkeys("abc", "the"), "--max-postings", "2")
    assert lines == ["the\t{{a:1},{b:1}}", "the\t{{c:1}}"]


def test_event_counts(run):
    make_record = "<Event>\n<System><EventID>{}</EventID></System>\n</Event>\n".format
    files = {
        "a.xml": (make_record(4673) + make_record(4672)) * 4,
        "b.xml": "<Event></Event>" + make_record("07"),
    }
    lines, counters = run("event-counts", files, *EVENT_TAGS)
    assert lines == ["07\t1", "4672\t4", "4673\t4"]
    assert counters == ["NUM_EVENTS=10", "NUM_EVENT_IDS=3", "WITHOUT_ID=1"]


def test_strict_event_counts_fail_and_leave_no_output(spark, tmp_path, capsys):
    input_dir = write_files(tmp_path / "in", {"a.xml": "<Event>bare</Event>"})
    command = ["event-counts", input_dir, f"{tmp_path}/out", *EVENT_TAGS]
    assert main([*command, "--strict"]) == 1
    assert (
        "no element EventID in record: <Event>bare</Event>" in capsys.readouterr().err
    )
    assert [path.name for path in tmp_path.iterdir()] == ["in"]
    assert main(command) == 0


@pytest.mark.parametrize(
    "command",
    [
        ["sales-totals"],
        ["word-count"],
        ["word-count", "--words", "alpha"],
        ["inverted-index"],
        ["event-counts", *EVENT_TAGS],
    ],
)
def test_existing_output_directory_is_rejected(spark, tmp_path, capsys, command):
    existing_dir = write_files(tmp_path, {"kept": "kept"})
    assert main([command[0], existing_dir, existing_dir, *command[1:]]) == 1
    assert "already exists" in capsys.readouterr().err
    assert [path.name for path in tmp_path.iterdir()] == ["kept"]


def test_missing_input_path_fails(spark, tmp_path):
    assert main(["sales-totals", f"{tmp_path}/missing", f"{tmp_path}/out"]) == 1


@pytest.mark.parametrize(
    "command", [[], ["word-count", "in"], ["list-users", "in", "out"]]
)
def test_missing_arguments_print_usage(capsys, command):
    with pytest.raises(SystemExit) as exc_info:
        main(command)
    assert exc_info.value.code == 2 and "usage:" in capsys.readouterr().err


def test_query_can_be_run_by_name(spark, awkward_dir, tmp_path):
    path_args = ["--output", f"{tmp_path}/out", "--root", f"{tmp_path}/store"]
    assert main(["query", "sales_rejected_lines", awkward_dir, *path_args]) == 0
    assert "reason" in spark.read.parquet(f"{tmp_path}/out").columns
    assert (tmp_path / "store/quarantine").exists()
