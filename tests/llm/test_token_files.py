import numpy as np
import pytest

from hangarcast.llm import token_files
from hangarcast.llm.token_files import document_lengths


def collect_lengths(spark, directory, separator, **options):
    rows = document_lengths(spark, str(directory), separator, **options).collect()
    return sorted((row.file.rpartition("/")[2], *row[1:]) for row in rows)


@pytest.mark.parametrize(("token_bytes", "block_tokens"), [(2, 7), (4, 64), (2, 10**6)])
def test_handles_documents_spanning_blocks(
    spark, tmp_path, monkeypatch, token_bytes, block_tokens
):
    monkeypatch.setattr(token_files, "BLOCKS_PER_STRETCH", 5)
    rng = np.random.default_rng(0)
    separator = 256**token_bytes - 1
    expected = []
    for name in ("a.bin", "b.bin"):
        token_ids = []
        for ordinal, length in enumerate(
            [6, 7, 0, 0, 63, 400, *rng.integers(0, 30, 20)]
        ):
            expected.append((name, ordinal, len(token_ids), length, True))
            token_ids += [*rng.integers(0, separator, length), separator]
        np.array(token_ids, f"<u{token_bytes}").tofile(tmp_path / name)
    options = {"token_bytes": token_bytes, "block_tokens": block_tokens}
    assert collect_lengths(spark, tmp_path, separator, **options) == expected


def test_handles_edge_case_files(spark, tmp_path):
    (tmp_path / "deeper").mkdir()
    files = {
        "empty": b"",
        "half-an-id": b"\x01",
        "deeper/a name, 100%": b"\x01\x02",
        "unterminated": b"\x00\x00\x01\x02\x00\x00\x00\x00\x00\x00\x09",
        "unaligned": b"\x00\x01\x02\x00",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    assert collect_lengths(spark, tmp_path, 0x0201, block_tokens=2) == [
        ("a%20name,%20100%25", 0, 0, 0, True),
        ("unaligned", 0, 0, 2, False),
        ("unterminated", 0, 0, 1, True),
        ("unterminated", 1, 2, 3, False),
    ]


def test_empty_directory_returns_no_documents(spark, tmp_path):
    assert collect_lengths(spark, tmp_path, 0) == []


def test_rejects_separator_outside_token_id_range(spark, tmp_path):
    with pytest.raises(ValueError, match="separator"):
        document_lengths(spark, str(tmp_path), 70_000)
