"""Bronze folders with very many small files."""

from __future__ import annotations

from assaylake.entities import PRODUCT
from assaylake.plans.bronze import BronzeSnapshot
from assaylake.sources import lines, objects
from tests.builders import make_csv, write_files, make_row, values


def test_the_small_files_of_a_crowded_folder_are_not_planned_one_by_one(lake, root):
    write_files(
        root,
        {f"bronze/product/{number}.csv": b"id\n%d" % number for number in range(1200)},
    )
    found = lines.read_lines(lake, ["bronze/product"])
    assert not any(path.endswith(".csv") for path in found.inputFiles())
    assert sorted(map(int, values(found.where("line != 'id'"), "line"))) == list(
        range(1200)
    )


def test_a_crowded_folder_gives_the_files_and_rows_of_any_other(
    lake, root, monkeypatch
):
    names = [
        "a.csv",
        "b é+%20.CSV",
        "c 09:00.csv",
        "_d=1+%.csv",
        ".e.csv",
        "f[1]*?{x,y}\\.csv",
        "g.txt",
    ]
    names += ["sub/h.csv", "sub/_i.csv", "_sub/j.csv", ".sub/k.csv", "_day=1/l.csv"]
    # The stray marks and the bytes that are not UTF-8 are made up for the test.
    files = {
        ".csv": make_csv(PRODUCT, [make_row(PRODUCT)]),
        "empty.csv": b"",
        "mark.csv": b"\xef\xbb\xbf",
    }
    for name, end in zip(names, ["\n", "\r\n", "\r"] * 4):
        for rows, key in [(1, name), (9, f"{name[:-4]}-large{name[-4:]}")]:
            content = make_csv(
                PRODUCT,
                [make_row(PRODUCT, f"{key}{number}") for number in range(rows)],
                end=end,
            )
            files[key] = b"\xef\xbb\xbf" + content + b"P\xff"
    write_files(
        root, {f"bronze/product/{name}": content for name, content in files.items()}
    )

    def scan() -> tuple:
        with BronzeSnapshot.scan(lake, [PRODUCT]) as folder:
            data = values(
                folder.lines().where("is_data"), "file_name", "file_size", "line"
            )
            return (
                folder.by_entity,
                data,
                values(folder.rows(PRODUCT), *PRODUCT.columns),
            )

    expected = scan()
    monkeypatch.setattr(lines, "CROWDED_ENTRIES", 0)
    monkeypatch.setattr(objects, "BLOCK_BYTES", 300)
    assert scan() == expected
    assert (
        sum(
            "-large" in path
            for path in lines.read_lines(lake, ["bronze/product"]).inputFiles()
        )
        == 5
    )
