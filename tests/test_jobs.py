"""Text-to-text jobs on small hand-made files: golden outputs and the edge cases of each format.

All rows below are made up for the tests.
"""

import os

import pytest

MOVIES = """1::Amber Gate (1995)::Animation|Children's|Fantasy
2::Harbor, The (1996)::Drama
3::Night Loom: Part II (1999)::Fantasy|Drama
4::Unseen Isle (2000)::Fantasy
5::Café Noir (1998)::|Comedy||Drama|
10::Ash Crown (2001)::Dark Fantasy|Action
"""

RATINGS = """1::1::5::100
2::1::4::101
3::1::4::102
4::1::4::103
1::2::5::104
1::3::3::105
2::3::4::106
3::3::4::107
1::10::4.5::108
2::10::5::109
1::99::5::110
5::01::1::111
"""

TRIPS = """B001,1/1/2015,120,900
B001,1/8/2015,80,300
B001,1/2/2015,5,50
B002,01/04/2015,7,70
B002,1/11/2015,3,30,extra
B002,2/28/2015,1,9
"""

VIDEOS = """v1|u1|950|Entertainment|120|500|4.75
v2|u2|900|Entertainment|60|10|4.25
v3|u3|800|People & Blogs|30|5|3
v4|u1|700|People & Blogs|45|7|4
v5|u4|600|People & Blogs|90|9|4
v6|u5|500|Music|200|99|5
v7|u5|400|Music|210|0|0
"""


def write(folder: str, name: str, text: str) -> str:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def read_output(path: str) -> list[str]:
    lines = []
    for name in sorted(os.listdir(path)):
        if name.startswith("part-"):
            with open(os.path.join(path, name), encoding="utf-8") as f:
                lines.extend(f.read().splitlines())
    return lines


# ---------------------------------------------------------------- bad input fails and writes nothing


# ---------------------------------------------------------------- semantics


def test_command_line_runs_a_job(spark, scratch):
    from tally.__main__ import main

    src = write(scratch, "trips.csv", TRIPS)
    out = os.path.join(scratch, "out")
    assert main(["weekday-trips", src, out]) == 0
    assert read_output(out)[0] == "B001,FRI\t50,5"
    assert main(["top-video-categories", src, os.path.join(scratch, "bad"), "--k", "0"]) == 1
