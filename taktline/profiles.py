"""Department profiles: the fixed sheet texts each department's workbook uses.

SMT (surface-mount lines), EOL (end-of-line test) and ASSY (assembly) keep
the same kind of day sheet with different labels. The values below must
match the workbooks exactly, so they are written out as the sheets spell
them.
"""

from __future__ import annotations

from dataclasses import dataclass

DEPARTMENTS = ("SMT", "EOL", "ASSY")

# Header cells that repeat inside a day sheet: the shift column header and
# the line (SMT, ASSY) or machine (EOL) column header.
SHIFT_HEADER = "班別"
LINE_HEADER = {"SMT": "線別", "EOL": "機台編號", "ASSY": "線別"}

# SMT sheets carry a formula row whose line cell reads this text.
FORMULA_LINE = "公式"

# Reason value written when a filled reason cell names no heading text
# ("no anomaly").
NO_ANOMALY = "無異常"


@dataclass(frozen=True)
class ReasonHeading:
    """One numbered heading of a reason cell: its category and label text."""

    category: str
    label: str


# Numbered headings of the SMT reason cell, in template order: setup
# (changeover / first article), repair, process abnormality, material
# abnormality, loaned out, waiting for material / other.
SMT_HEADINGS = (
    ReasonHeading("調機", "1.調機(換線/首件):"),
    ReasonHeading("維修", "2.維修:"),
    ReasonHeading("製程異常", "3.製程異常:"),
    ReasonHeading("物料異常", "4.物料異常:"),
    ReasonHeading("借出", "5.借出:"),
    ReasonHeading("待料/.其他", "6.待料/.其他(交接班5S/收線):"),
)

# Numbered headings of the EOL reason cell, in template order: repair,
# process, waiting for material, material.
EOL_HEADINGS = (
    ReasonHeading("維修", "1. 維修:"),
    ReasonHeading("製程", "2. 製程:"),
    ReasonHeading("待料", "3. 待料:"),
    ReasonHeading("物料", "4. 物料:"),
)

REASON_HEADINGS = {"SMT": SMT_HEADINGS, "EOL": EOL_HEADINGS}


def reason_template(dept: str) -> str:
    """The untouched reason cell: every heading label on its own line."""
    return "\n".join(h.label for h in REASON_HEADINGS[dept])


# Received report files ------------------------------------------------------

# The by-date summary sheet; its header is in row 4.
SUMMARY_SHEET = {"SMT": "SMT_BY日期總表", "EOL": "EOL BY日期總表", "ASSY": "組裝BY日期總表"}
SUMMARY_HEADER_ROW = 4

# Row of a day sheet's header.
DAY_HEADER_ROW = {"SMT": 9, "EOL": 4, "ASSY": 4}

# Headers of the summary table per field, without white space.
_SUMMARY_HEADERS = {
    "day": "日期", "target_uph": "平均目標UPH（PCS）", "planned_hours": "計畫投產工時(Hrs)",
    "target_qty": "目標產量（PCS）", "actual_qty": "實際產量(PCS）", "efficiency": "產能效率*",
    "run_hours": "稼動時間Run（H）", "setup_min": "调机工时Setup(min)", "down_min": "機台維修時間Down(min)",
    "process_hold_min": "製程異常時間Hold(min)", "material_hold_min": "物料異常時間Hold(min)",
    "loaned_min": "借出工時RD(min)", "idle_min": "待料時間Idel（min）", "line_off": "未開線Off(min）",
    "inspect_scrap_qty": "檢驗報廢數", "defect_qty": "待判&不良品數", "scrap_qty": "報廢數",
    "defect_rate": "不良率", "first_pass_yield": "直通率%",
}
SUMMARY_HEADERS = {
    "SMT": {f: h for f, h in _SUMMARY_HEADERS.items() if f != "line_off"} | {"idle_min": "待料時間/其它Idel(min)"},
    "EOL": _SUMMARY_HEADERS,
    "ASSY": _SUMMARY_HEADERS | {"planned_hours": "投產工時(Hrs)", "actual_qty": "實際產量（PCS）", "line_off": "未編制開線"},
}

# Headers of the day sheets per field, without white space. One header may
# stand over several columns, whose fields are given together.
_TIMES = {("start_time",): "投產開始時間(起)", ("end_time",): "投產結束時間(迄)"}
DAY_HEADERS = {
    "SMT": {("shift",): "班別", ("line",): "線別", ("work_order",): "制令號", ("model",): "機種", **_TIMES,
            ("actual_qty",): "實際產量(PCS）", ("input_hours",): "投入工時(Hrs)", ("actual_uph",): "實際UPH(pcs)",
            ("efficiency",): "產能效率", ("reason_text",): "未达成/異常原因"},
    "EOL": {("shift",): "班別", ("line",): "機台編號", ("work_order",): "製令編號", ("model",): "機種", **_TIMES,
            ("actual_qty",): "實際產量", ("input_hours",): "投入工時", ("actual_uph",): "實際UPH",
            ("efficiency",): "產能效率", ("reason_text",): "未達成/異常原因"},
    "ASSY": {("shift",): "班別", ("line",): "線別", ("work_order",): "制令號", ("model",): "機種", **_TIMES,
             ("actual_qty",): "實際產量(PCS）", ("input_hours",): "投入工時(Hrs)", ("actual_uph",): "實際UPHpcs)",
             ("line_off",): "未編制開線",
             ("setup_note", "setup_time", "repair_note", "repair_time"): "未达成/異常原因:(分鐘)",
             ("staff_note", "staff_time", "equipment_note", "equipment_time"): "Remark:(分鐘)"},
}
