"""Declared schemas and constraints of the ten operational tables.

Every reader in the library binds columns to these types instead of inferring
them, and the integrity checks, loaders, defaults and delete actions are all
driven from the same specs, so a constraint is stated exactly once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

HOME_COUNTRY = "Kazakhstan"
DEFAULT_CITY = "Almaty"

# Allowed values of the enumerated columns, in their seed order.
EMPLOYEE_ROLES = ["driver", "manager", "dispatcher", "warehouse_worker"]
VEHICLE_TYPES = ["truck", "van", "motorcycle", "trailer"]
SHIPMENT_STATUSES = ["pending", "in_transit", "delivered", "cancelled", "returned"]
INVOICE_STATUSES = ["unpaid", "paid", "overdue", "cancelled"]
EVENT_TYPES = [
    "created",
    "picked_up",
    "arrived_warehouse",
    "departed_warehouse",
    "out_for_delivery",
    "delivered",
    "failed_attempt",
    "returned",
    "cancelled",
]

# Event chain a shipment in each status is expected to have logged, in order.
EVENT_CHAINS = {
    "pending": ["created"],
    "in_transit": ["created", "picked_up", "arrived_warehouse", "departed_warehouse", "out_for_delivery"],
    "delivered": [
        "created",
        "picked_up",
        "arrived_warehouse",
        "departed_warehouse",
        "out_for_delivery",
        "delivered",
    ],
    "cancelled": ["created", "cancelled"],
    "returned": ["created", "picked_up", "out_for_delivery", "failed_attempt", "returned"],
}

LONG, INT, SHORT = T.LongType(), T.IntegerType(), T.ShortType()
STR, BOOL, DATE, TS = T.StringType(), T.BooleanType(), T.DateType(), T.TimestampNTZType()


def dec(p: int, s: int) -> T.DecimalType:
    return T.DecimalType(p, s)


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str
    on_delete: str  # "cascade", "set_null" or "restrict"


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: list[tuple[str, T.DataType]]
    nullable: frozenset[str]
    unique: list[tuple[str, ...]]
    lengths: dict[str, int] = field(default_factory=dict)
    domains: dict[str, list[str]] = field(default_factory=dict)
    positive: tuple[str, ...] = ()
    foreign_keys: list[ForeignKey] = field(default_factory=list)
    defaults: dict[str, object] = field(default_factory=dict)
    versioned: bool = True

    @property
    def key(self) -> str:
        return self.columns[0][0]

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, t, True) for c, t in self.columns])

    @property
    def required(self) -> list[str]:
        return [c for c, _ in self.columns if c not in self.nullable]


# Clock defaults are markers resolved against the caller's `now`.
NOW = "__now__"
TODAY = "__today__"

_AUDIT = [("updated_at", TS), ("version", INT)]

TABLES: dict[str, TableSpec] = {}


def _add(spec: TableSpec) -> None:
    TABLES[spec.name] = spec


_add(
    TableSpec(
        name="client_accounts",
        columns=[
            ("client_id", LONG),
            ("company_name", STR),
            ("contact_name", STR),
            ("email", STR),
            ("phone", STR),
            ("address", STR),
            ("city", STR),
            ("country", STR),
            ("created_at", TS),
            *_AUDIT,
        ],
        nullable=frozenset({"contact_name", "phone", "address", "city", "updated_at"}),
        unique=[("client_id",), ("email",)],
        lengths={"company_name": 200, "contact_name": 100, "email": 150, "phone": 20, "city": 100, "country": 100},
        defaults={"country": HOME_COUNTRY, "created_at": NOW, "updated_at": None, "version": 1},
    )
)
_add(
    TableSpec(
        name="warehouses",
        columns=[
            ("warehouse_id", LONG),
            ("name", STR),
            ("address", STR),
            ("city", STR),
            ("country", STR),
            ("capacity_m3", dec(10, 2)),
            ("is_active", BOOL),
            *_AUDIT,
        ],
        nullable=frozenset({"updated_at"}),
        unique=[("warehouse_id",)],
        lengths={"name": 150, "city": 100, "country": 100},
        defaults={"country": HOME_COUNTRY, "is_active": True, "updated_at": None, "version": 1},
    )
)
_add(
    TableSpec(
        name="employees",
        columns=[
            ("employee_id", LONG),
            ("first_name", STR),
            ("last_name", STR),
            ("role", STR),
            ("email", STR),
            ("phone", STR),
            ("hired_at", DATE),
            ("is_active", BOOL),
            *_AUDIT,
        ],
        nullable=frozenset({"phone", "updated_at"}),
        unique=[("employee_id",), ("email",)],
        lengths={"first_name": 100, "last_name": 100, "role": 50, "email": 150, "phone": 20},
        domains={"role": EMPLOYEE_ROLES},
        defaults={"hired_at": TODAY, "is_active": True, "updated_at": None, "version": 1},
    )
)
_add(
    TableSpec(
        name="vehicles",
        columns=[
            ("vehicle_id", LONG),
            ("plate_number", STR),
            ("model", STR),
            ("type", STR),
            ("capacity_kg", dec(10, 2)),
            ("capacity_m3", dec(10, 2)),
            ("year", SHORT),
            ("is_available", BOOL),
            ("assigned_driver", LONG),
            *_AUDIT,
        ],
        nullable=frozenset({"assigned_driver", "updated_at"}),
        unique=[("vehicle_id",), ("plate_number",)],
        lengths={"plate_number": 20, "model": 100, "type": 50},
        domains={"type": VEHICLE_TYPES},
        foreign_keys=[ForeignKey("assigned_driver", "employees", "employee_id", "set_null")],
        defaults={"is_available": True, "updated_at": None, "version": 1},
    )
)
_add(
    TableSpec(
        name="routes",
        columns=[
            ("route_id", LONG),
            ("name", STR),
            ("origin_city", STR),
            ("dest_city", STR),
            ("distance_km", dec(10, 2)),
            ("estimated_hours", dec(6, 2)),
            *_AUDIT,
        ],
        nullable=frozenset({"distance_km", "estimated_hours", "updated_at"}),
        unique=[("route_id",)],
        lengths={"name": 150, "origin_city": 100, "dest_city": 100},
        defaults={"updated_at": None, "version": 1},
    )
)
_add(
    TableSpec(
        name="shipments",
        columns=[
            ("shipment_id", LONG),
            ("client_id", LONG),
            ("vehicle_id", LONG),
            ("route_id", LONG),
            ("origin_warehouse", LONG),
            ("dest_warehouse", LONG),
            ("status", STR),
            ("total_weight_kg", dec(10, 2)),
            ("total_volume_m3", dec(10, 2)),
            ("scheduled_date", DATE),
            ("delivered_at", TS),
            ("notes", STR),
            ("created_at", TS),
            *_AUDIT,
        ],
        nullable=frozenset(
            {
                "vehicle_id",
                "route_id",
                "origin_warehouse",
                "dest_warehouse",
                "total_weight_kg",
                "total_volume_m3",
                "delivered_at",
                "notes",
                "updated_at",
            }
        ),
        unique=[("shipment_id",)],
        lengths={"status": 50},
        domains={"status": SHIPMENT_STATUSES},
        foreign_keys=[
            ForeignKey("client_id", "client_accounts", "client_id", "restrict"),
            ForeignKey("vehicle_id", "vehicles", "vehicle_id", "set_null"),
            ForeignKey("route_id", "routes", "route_id", "set_null"),
            ForeignKey("origin_warehouse", "warehouses", "warehouse_id", "set_null"),
            ForeignKey("dest_warehouse", "warehouses", "warehouse_id", "set_null"),
        ],
        defaults={"status": "pending", "created_at": NOW, "updated_at": None, "version": 1},
    )
)
_add(
    TableSpec(
        name="shipment_items",
        columns=[
            ("item_id", LONG),
            ("shipment_id", LONG),
            ("description", STR),
            ("quantity", INT),
            ("weight_kg", dec(10, 3)),
            ("volume_m3", dec(10, 3)),
            ("is_fragile", BOOL),
            ("is_hazardous", BOOL),
            ("declared_value", dec(12, 2)),
        ],
        nullable=frozenset({"volume_m3", "declared_value"}),
        unique=[("item_id",)],
        lengths={"description": 255},
        positive=("quantity",),
        foreign_keys=[ForeignKey("shipment_id", "shipments", "shipment_id", "cascade")],
        defaults={"is_fragile": False, "is_hazardous": False},
        versioned=False,
    )
)
_add(
    TableSpec(
        name="delivery_events",
        columns=[
            ("event_id", LONG),
            ("shipment_id", LONG),
            ("employee_id", LONG),
            ("event_type", STR),
            ("location", STR),
            ("notes", STR),
            ("occurred_at", TS),
        ],
        nullable=frozenset({"employee_id", "location", "notes"}),
        unique=[("event_id",)],
        lengths={"event_type": 80, "location": 200},
        domains={"event_type": EVENT_TYPES},
        foreign_keys=[
            ForeignKey("shipment_id", "shipments", "shipment_id", "cascade"),
            ForeignKey("employee_id", "employees", "employee_id", "set_null"),
        ],
        defaults={"occurred_at": NOW},
        versioned=False,
    )
)
_add(
    TableSpec(
        name="invoices",
        columns=[
            ("invoice_id", LONG),
            ("shipment_id", LONG),
            ("client_id", LONG),
            ("amount", dec(12, 2)),
            ("currency", STR),
            ("issued_at", DATE),
            ("due_at", DATE),
            ("paid_at", DATE),
            ("status", STR),
            *_AUDIT,
        ],
        nullable=frozenset({"paid_at", "updated_at"}),
        unique=[("invoice_id",)],
        lengths={"currency": 3, "status": 20},
        domains={"status": INVOICE_STATUSES},
        foreign_keys=[
            ForeignKey("shipment_id", "shipments", "shipment_id", "restrict"),
            ForeignKey("client_id", "client_accounts", "client_id", "restrict"),
        ],
        defaults={"currency": "KZT", "issued_at": TODAY, "status": "unpaid", "updated_at": None, "version": 1},
    )
)
_add(
    TableSpec(
        name="warehouse_inventory",
        columns=[
            ("inventory_id", LONG),
            ("warehouse_id", LONG),
            ("item_id", LONG),
            ("stored_at", TS),
            ("removed_at", TS),
            ("slot_label", STR),
            *_AUDIT,
        ],
        nullable=frozenset({"removed_at", "slot_label", "updated_at"}),
        unique=[("inventory_id",), ("warehouse_id", "item_id")],
        lengths={"slot_label": 50},
        foreign_keys=[
            ForeignKey("warehouse_id", "warehouses", "warehouse_id", "cascade"),
            ForeignKey("item_id", "shipment_items", "item_id", "cascade"),
        ],
        defaults={"stored_at": NOW, "updated_at": None, "version": 1},
    )
)

# Parents before children: the order in which tables are loaded.
LOAD_ORDER = [
    "client_accounts",
    "warehouses",
    "employees",
    "vehicles",
    "routes",
    "shipments",
    "shipment_items",
    "delivery_events",
    "invoices",
    "warehouse_inventory",
]

# Pending client edits: not an operational table of the order system, but read
# with a declared schema like one.
ACCOUNT_REVISIONS_SCHEMA = T.StructType(
    [
        T.StructField("revision_id", LONG),
        T.StructField("client_id", LONG),
        T.StructField("expected_version", INT),
        T.StructField("company_name", STR),
        T.StructField("contact_name", STR),
        T.StructField("email", STR),
        T.StructField("phone", STR),
        T.StructField("address", STR),
        T.StructField("city", STR),
        T.StructField("country", STR),
        T.StructField("changed_at", TS),
        T.StructField("source", STR),
    ]
)

# The account fields a revision carries, in table order.
ACCOUNT_FIELDS = ["company_name", "contact_name", "email", "phone", "address", "city", "country"]


def load_waves(names: list[str] | None = None) -> list[list[str]]:
    """Tables grouped so that each group's parents are all in earlier groups.

    Tables within one group do not reference each other and can be loaded at
    the same time; groups keep LOAD_ORDER's order inside.
    """
    names = names or LOAD_ORDER
    level: dict[str, int] = {}
    for name in LOAD_ORDER:
        parents = [fk.parent for fk in TABLES[name].foreign_keys if fk.parent != name and fk.parent in names]
        level[name] = 1 + max((level[p] for p in parents), default=-1)
    waves: dict[int, list[str]] = {}
    for name in LOAD_ORDER:
        if name in names:
            waves.setdefault(level[name], []).append(name)
    return [waves[k] for k in sorted(waves)]
