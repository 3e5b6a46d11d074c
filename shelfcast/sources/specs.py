"""What each input table must hold: its columns, their kinds, its key and its headers in CSV files."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from enum import Enum

ARRIVAL_COLUMN = "received_at"


class FieldKind(Enum):
    CODE = "code"
    LABEL = "label"
    DATE = "date"
    NUMBER = "number"
    FLAG = "flag"
    LEAD_TIME = "lead time"

    @property
    def is_numeric(self) -> bool:
        return self in (FieldKind.NUMBER, FieldKind.FLAG, FieldKind.LEAD_TIME)

    @property
    def sql_type(self) -> str:
        """The type of the column once it is clean."""
        types = {
            FieldKind.DATE: "DATE",
            FieldKind.NUMBER: "DOUBLE",
            FieldKind.FLAG: "INT",
            FieldKind.LEAD_TIME: "INT",
        }
        return types.get(self, "STRING")


@dataclass(frozen=True)
class Field:
    """One column. ``header`` is its name in CSV files, and ``alias`` what some providers call it instead.

    ``clean_name`` replaces ``name`` in the clean table.
    """

    name: str
    kind: FieldKind
    header: str | None = None
    alias: str | None = None
    required: bool = True
    clean_name: str | None = None


@dataclass(frozen=True)
class TableSpec:
    name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]
    file_name: str | None = None

    @property
    def required(self) -> tuple[Field, ...]:
        return tuple(field for field in self.fields if field.required)

    @property
    def text_schema(self) -> str:
        """The layout in which an extract lands: every cell as text, and the time of arrival."""
        cells = ", ".join(f"{field.name} STRING" for field in self.fields)
        return f"{cells}, {ARRIVAL_COLUMN} TIMESTAMP_NTZ"

    def fields_for(self, columns: Iterable[str]) -> tuple[Field, ...]:
        """The declared fields, then any further columns of a table as optional labels."""
        known = {field.name for field in self.fields} | {ARRIVAL_COLUMN}
        extras = (
            Field(name, FieldKind.LABEL, required=False)
            for name in columns
            if name not in known
        )
        return (*self.fields, *extras)


SALES = TableSpec(
    name="sales_daily",
    file_name="sales_daily.csv",
    key=("sku", "sale_date"),
    fields=(
        Field("sku", FieldKind.CODE, "SKU"),
        Field("sale_date", FieldKind.DATE, "Date"),
        Field("units_sold", FieldKind.NUMBER, "Units_Sold"),
        Field("revenue", FieldKind.NUMBER, "Revenue"),
        Field("price", FieldKind.NUMBER, "Price"),
        Field("promotion", FieldKind.FLAG, "Promotion"),
        Field("currency", FieldKind.CODE, "Currency", required=False),
    ),
)

MASTER = TableSpec(
    name="sku_master",
    file_name="sku_master.csv",
    key=("sku",),
    fields=(
        Field("sku", FieldKind.CODE, "SKU"),
        Field("product_name", FieldKind.LABEL, "Product_Name", required=False),
        Field("category", FieldKind.LABEL, "Category"),
        Field("subcategory", FieldKind.LABEL, "Subcategory", required=False),
        Field("launch_date", FieldKind.DATE, "Launch_Date"),
        Field("cost_price", FieldKind.NUMBER, "Cost_Price"),
        Field("selling_price", FieldKind.NUMBER, "Selling_Price"),
        Field(
            "gross_margin_per_unit",
            FieldKind.NUMBER,
            "Gross_Margin_Per_Unit",
            required=False,
        ),
    ),
)

CALENDAR = TableSpec(
    name="retail_calendar",
    file_name="calendar.csv",
    key=("cal_date",),
    fields=(
        Field("cal_date", FieldKind.DATE, "Date", alias="date"),
        Field("is_weekend", FieldKind.FLAG, "is_weekend", required=False),
        Field("is_holiday", FieldKind.FLAG, "is_holiday", required=False),
        Field("holiday_name", FieldKind.LABEL, "holiday_name", required=False),
        Field("promotion_event", FieldKind.LABEL, "promotion_event", required=False),
    ),
)

SNAPSHOTS = TableSpec(
    name="inventory_snapshots",
    file_name="inventory_snapshots.csv",
    key=("sku", "snapshot_date"),
    fields=(
        Field("sku", FieldKind.CODE, "SKU"),
        Field("snapshot_date", FieldKind.DATE, "Date", alias="Snapshot_Date"),
        Field(
            "current_stock",
            FieldKind.NUMBER,
            "On_Hand",
            alias="Current_Stock",
            clean_name="on_hand",
        ),
        Field("on_order", FieldKind.NUMBER, "On_Order"),
        Field("lead_time_days", FieldKind.LEAD_TIME, "Lead_Time_Days"),
        Field("inventory_value", FieldKind.NUMBER, "Inventory_Value", required=False),
        Field(
            "provider_safety_stock", FieldKind.NUMBER, "Safety_Stock", required=False
        ),
        Field(
            "provider_reorder_point", FieldKind.NUMBER, "Reorder_Point", required=False
        ),
    ),
)

# In the order in which strict ingestion checks them.
EXTRACTS = (SALES, MASTER, CALENDAR, SNAPSHOTS)

PROMOTION_PLAN = TableSpec(
    name="promotion_plan",
    file_name="promotion_plan.csv",
    key=("sku", "plan_date"),
    fields=(
        Field("sku", FieldKind.CODE),
        Field("plan_date", FieldKind.DATE),
        Field("promo", FieldKind.FLAG),
    ),
)

PLANNER_FORECASTS = TableSpec(
    name="planner_forecasts",
    file_name="planner_forecasts.csv",
    key=("origin", "sku", "forecast_date"),
    fields=(
        Field("origin", FieldKind.DATE),
        Field("sku", FieldKind.CODE),
        Field("forecast_date", FieldKind.DATE),
        Field("planned_units", FieldKind.NUMBER),
    ),
)

POLICY_SHEET = TableSpec(
    name="policy_inputs",
    file_name="policy_inputs.csv",
    key=("sku",),
    fields=(
        Field("sku", FieldKind.CODE),
        Field("current_stock", FieldKind.NUMBER),
        Field("on_order", FieldKind.NUMBER),
        Field("lead_time_days", FieldKind.LEAD_TIME),
        Field("unit_cost", FieldKind.NUMBER),
        Field("price", FieldKind.NUMBER),
        Field("demand_std", FieldKind.NUMBER),
        Field("lead_time_demand", FieldKind.NUMBER),
        Field("review_demand", FieldKind.NUMBER),
        Field("demand_60d", FieldKind.NUMBER),
        Field("avg_daily_demand", FieldKind.NUMBER),
    ),
)
