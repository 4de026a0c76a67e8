"""Native page extraction against a brute-force parse with the standard-library HTML parser."""

import json
import re
from html.parser import HTMLParser

import pytest

from sportsframe.sources import pages
from sportsframe.sources.tables import read_table


class _Tables(HTMLParser):
    """Collects the first table's rows as (in_head, [cell texts]) and div-grid rows."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tables = 0
        self.in_first = False
        self.section = None
        self.rows = []
        self.cell = None
        self.grid_depth = 0
        self.grid_rows = []
        self.div_stack = []

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        cls = (a.get("class") or "").split()
        if tag == "table":
            self.tables += 1
            self.in_first = self.tables == 1
        elif self.in_first and tag in ("thead", "tbody"):
            self.section = tag
        elif self.in_first and tag == "tr":
            self.rows.append((self.section == "thead", []))
        elif self.in_first and tag in ("td", "th"):
            self.cell = []
        if tag == "div":
            self.div_stack.append(cls)
            if "divtable-mobile" in cls:
                self.grid_depth = len(self.div_stack)
            elif self.grid_depth and "tr" in cls:
                self.grid_rows.append([])
            elif self.grid_depth and "td" in cls and self.grid_rows:
                self.cell = []

    def handle_endtag(self, tag):
        if tag == "table":
            self.in_first = False
        elif self.in_first and tag in ("td", "th") and self.cell is not None:
            self.rows[-1][1].append("".join(self.cell).strip())
            self.cell = None
        if tag == "div" and self.div_stack:
            cls = self.div_stack.pop()
            if self.grid_depth and "td" in cls and self.cell is not None:
                self.grid_rows[-1].append("".join(self.cell).strip())
                self.cell = None
            if "divtable-mobile" in cls:
                self.grid_depth = 0

    def handle_data(self, data):
        if self.cell is not None:
            self.cell.append(data)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_tables_grids_and_feeds_match_brute_force(spark, request, which):
    pg = read_table(spark, request.getfixturevalue(which), "stat_pages")
    native_t = {(r.page_id, r.row_no): (r.headers, r.cells)
                for r in pages.extract_page_tables(pg).collect()}
    native_g = {(r.page_id, r.row_no): (r.player_name, r.position, r.injury, r.wed, r.thu, r.fri,
                                        r.game)
                for r in pages.extract_div_grid(pg).collect()}
    native_f = {(r.page_id, r.rec_no): (r.player_name, r.position, r.status, r.description)
                for r in pages.extract_embedded_records(pg).collect()}
    want_t, want_g, want_f = {}, {}, {}
    for r in pg.select("page_id", "html").collect():
        p = _Tables()
        p.feed(r.html)
        head = [cells for in_head, cells in p.rows if in_head]
        body = [cells for in_head, cells in p.rows if not in_head]
        for i, cells in enumerate(body, start=1):
            want_t[(r.page_id, i)] = (head[-1], cells)
        k = 0
        for cells in p.grid_rows:
            m = re.search(r"\((QB|RB|WR|TE)\)", cells[0]) if cells else None
            if len(cells) >= 6 and m:
                k += 1
                want_g[(r.page_id, k)] = (cells[0].split("(")[0].strip(), m.group(1), *cells[1:6])
        for s in re.findall(r"(?is)<script[^>]*>(.*?)</script>", r.html):
            n = 0
            for line in s.split("\n"):
                line = line.strip().rstrip(",")
                if line.startswith("{"):
                    rec = json.loads(line)
                    n += 1
                    want_f[(r.page_id, n)] = (rec["alt"], rec["position"], rec["status"],
                                              rec["description"])
    assert native_t == want_t
    assert native_g == want_g
    assert native_f == want_f
