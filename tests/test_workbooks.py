"""Spreadsheet input: a small workbook written by the test is read back cell by cell."""

import os
import zipfile

from tonnage.sources.workbooks import read_workbook_cells, sheet_table


def write_xlsx(path):
    # A made-up two-sheet workbook: a materials sheet with a title row, shared and inline strings.
    content_types = ('<?xml version="1.0" encoding="UTF-8"?><Types xmlns="http://schemas.openxmlformats.org/package/2006/'
                     'content-types"></Types>')
    workbook = ('<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
                'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>'
                '<sheet name="Material intensities" sheetId="1" r:id="rId1"/>'
                '<sheet name="Other" sheetId="2" r:id="rId2"/></sheets></workbook>')
    rels = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
            '<Relationship Id="rId2" Target="worksheets/sheet2.xml"/></Relationships>')
    shared = ('<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
              '<si><t>Technology name</t></si><si><t>steel</t></si><si><t>Wind, offshore</t></si></sst>')
    sheet1 = ('<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
              '<row r="1"><c r="A1" t="inlineStr"><is><t>Title line</t></is></c></row>'
              '<row r="2"><c r="A2" t="s"><v>0</v></c><c r="B2" t="s"><v>1</v></c></row>'
              '<row r="3"><c r="A3" t="s"><v>2</v></c><c r="B3"><v>1.25</v></c></row>'
              '<row r="4"><c r="A4" t="inlineStr"><is><t>Solar</t></is></c></row>'
              '</sheetData></worksheet>')
    sheet2 = ('<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
              '<row r="1"><c r="AA1"><v>7</v></c></row></sheetData></worksheet>')
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("[Content_Types].xml", content_types)
        z.writestr("xl/workbook.xml", workbook)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/sharedStrings.xml", shared)
        z.writestr("xl/worksheets/sheet1.xml", sheet1)
        z.writestr("xl/worksheets/sheet2.xml", sheet2)


def test_workbook_cells_and_sheet_table(spark, scratch):
    folder = os.path.join(scratch, "books")
    os.makedirs(folder)
    write_xlsx(os.path.join(folder, "materials.xlsx"))
    cells = read_workbook_cells(spark, folder)
    other = cells.filter("sheet = 'Other'").collect()
    assert [(r.row, r.column, r.value) for r in other] == [(1, 27, "7")]
    table = sheet_table(cells, "Material intensities", header_row=2, numeric=["steel"])
    got = sorted((r["Technology name"], r["steel"]) for r in table.collect())
    assert got == [("Solar", None), ("Wind, offshore", 1.25)]
