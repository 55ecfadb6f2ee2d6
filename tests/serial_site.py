"""Sequential reference implementation of the site, used to verify the set-based writes."""

from __future__ import annotations

from datetime import timedelta

from pledgelake.schema import TABLES
from pledgelake.sources.journal import ROW_INSERT_TARGETS

REFUND_PERIOD = timedelta(days=90)
EMPLOYEE_TABLES = ("employees", "project_types", "verifies")
MONEY_COLUMNS = ("salary", "goal", "min_amt", "amount")


class WriteRejected(Exception):
    """Raised with (outcome, reason) when a write is skipped or fails."""


def skip_if(condition, reason):
    if condition:
        raise WriteRejected("skipped", reason)


def fail_if(condition, reason):
    if condition:
        raise WriteRejected("failed", reason)


def key_of(table, row):
    return tuple(row[column] for column in TABLES[table].key)


def row_for(table, write):
    fields = {**write, "id": write["eid" if table in EMPLOYEE_TABLES else "pid"]}
    return {column: fields.get(column) for column in TABLES[table].columns}


def enforce_column_limits(table, row):
    for column, max_length in TABLES[table].max_chars.items():
        if row[column] is not None:
            fail_if(row[column][max_length:].strip(" "), "too_long")
            row[column] = row[column][:max_length]
    return row


class SerialSite:
    def __init__(self, tables):
        self.rows = {
            name: {key_of(name, row): dict(row) for row in tables[name]}
            for name in TABLES
        }

    def run(self, journal):
        """Apply the writes in order and return {seq: (outcome, reason)}."""
        outcomes = {}
        for seq, write in sorted({write["seq"]: write for write in journal}.items()):
            handler = getattr(self, f"on_{write['action']}", None)
            try:
                skip_if(handler is None, "unknown_action")
                outcomes[seq] = handler(write) or ("accepted", "ok")
            except WriteRejected as exc:
                outcomes[seq] = exc.args
        return outcomes

    def get(self, table, *key):
        return self.rows[table].get(key)

    def put(self, table, row):
        self.rows[table][key_of(table, row)] = row

    def having(self, table, column, value):
        return [row for row in self.rows[table].values() if row[column] == value]

    def check(self, table, row, key_exists=False, parents=None):
        fail_if(
            any(row[column] is None for column in row.keys() - {"cc2", "request"}),
            "not_null",
        )
        fail_if(any(row.get(column, 1) <= 0 for column in MONEY_COLUMNS), "check")
        fail_if(table == "users" and row["cc1"] == row["cc2"], "check")
        fail_if(table == "projects" and row["deadline"] < row["created"], "check")
        fail_if(key_exists, "primary_key")
        for fk in TABLES[table].parents:
            if parents is None or fk.parent in parents:
                parent = self.get(fk.parent, *(row[column] for column in fk.columns))
                fail_if(parent is None, "foreign_key")

    def insert(self, table, row):
        self.check(table, row, key_of(table, row) in self.rows[table])
        self.put(table, row)

    def edit(self, table, write):
        row = row_for(table, write)
        skip_if(key_of(table, row) not in self.rows[table], "no_match")
        self.check(table, row)
        self.put(table, row)

    def rename(self, old_key, new_key, **columns):
        for table, column in columns.items():
            for row in self.having(table, column, old_key):
                del self.rows[table][key_of(table, row)]
                self.put(table, {**row, column: new_key})

    def email_in_use(self, email):
        return any(self.get(table, email) for table in ("users", "backers", "creators"))

    def refundable_pledge(self, write):
        pledge = self.get("backs", write["email"], write["pid"])
        skip_if(pledge is None, "no_pledge")
        project = self.get("projects", write["pid"])
        total_pledged = sum(
            row["amount"] for row in self.having("backs", "id", write["pid"])
        )
        skip_if(project is None or total_pledged < project["goal"], "unfunded")
        skip_if(
            write["request"] is None or write["request"] <= project["deadline"],
            "too_early",
        )
        return pledge

    def on_insert_row(self, write):
        table = write["target"]
        skip_if(table not in ROW_INSERT_TARGETS, "unknown_target")
        row = (
            enforce_column_limits(table, row_for(table, write))
            if write["limited"]
            else row_for(table, write)
        )
        self.check(table, row, key_of(table, row) in self.rows[table])
        fail_if(table == "users" and not self.email_in_use(row["email"]), "no_role")
        fail_if(
            table == "projects" and not self.having("rewards", "id", row["id"]),
            "no_reward",
        )
        self.put(table, row)

    def on_restore_row(self, write):
        table = write["table_name"]
        fail_if(table not in TABLES, "unknown_table")
        row = row_for(table, write)
        self.insert(
            table, enforce_column_limits(table, row) if write["limited"] else row
        )

    def on_add_employee(self, write):
        self.insert("employees", row_for("employees", write))

    def on_add_type(self, write):
        self.insert("project_types", row_for("project_types", write))

    def on_add_verification(self, write):
        self.insert("verifies", row_for("verifies", write))

    def on_add_update(self, write):
        self.insert("updates", row_for("updates", write))

    def on_add_user(self, write):
        self.check("users", row_for("users", write), self.email_in_use(write["email"]))
        roles = {
            "BACKER": ["backers"],
            "CREATOR": ["creators"],
            "BOTH": ["backers", "creators"],
        }
        fail_if(write["kind"] not in roles, "no_role")
        for role in roles[write["kind"]]:
            fail_if(None in row_for(role, write).values(), "no_address")
        for table in ["users", *roles[write["kind"]]]:
            self.put(table, row_for(table, write))

    def on_add_project(self, write):
        pid, reward_names = write["pid"], write["names"]
        key_exists = self.get("projects", pid) or self.having("rewards", "id", pid)
        self.check("projects", row_for("projects", write), key_exists)
        fail_if(not reward_names, "no_reward")
        tiers = dict(zip(reward_names, write["amounts"] or []))
        fail_if(None in tiers or len(tiers) < len(reward_names), "bad_reward")
        fail_if(
            any(amount is None or amount <= 0 for amount in tiers.values()),
            "bad_reward",
        )
        self.put("projects", row_for("projects", write))
        for name, amount in tiers.items():
            self.put("rewards", {"name": name, "id": pid, "min_amt": amount})

    def on_add_pledge(self, write):
        project = self.get("projects", write["pid"])
        pledge_date = write["backing"]
        in_window = (
            project
            and pledge_date
            and project["created"] <= pledge_date <= project["deadline"]
        )
        skip_if(not in_window, "window")
        reward = self.get("rewards", write["name"], write["pid"])
        amount = write["amount"]
        skip_if(
            reward is None or amount is None or amount < reward["min_amt"], "minimum"
        )
        self.insert("backs", row_for("backs", write))

    def on_decide_refund(self, write):
        request_date = (self.get("backs", write["email"], write["pid"]) or {}).get(
            "request"
        )
        skip_if(request_date is None, "no_request")
        skip_if(write["decided"] and write["decided"] < request_date, "too_early")
        project = self.get("projects", write["pid"])
        if project and request_date <= project["deadline"] + REFUND_PERIOD:
            return self.insert("refunds", row_for("refunds", write))
        self.insert("refunds", {**row_for("refunds", write), "accepted": False})
        return "rewritten", "late"

    def on_request_refund(self, write):
        self.refundable_pledge(write)["request"] = write["request"]

    def on_edit_pledge(self, write):
        self.refundable_pledge(write)
        self.check("backs", row_for("backs", write), parents=["rewards"])
        self.put("backs", row_for("backs", write))

    def on_edit_user(self, write):
        self.edit("users", write)

    def on_edit_project(self, write):
        self.edit("projects", write)

    def on_rekey_user(self, write):
        old_key = write["email"]
        new_key = write["new_key"]
        skip_if(not self.get("users", old_key), "no_match")
        fail_if(new_key is None, "not_null")
        fail_if(self.email_in_use(new_key), "primary_key")
        fail_if(
            self.get("verifies", old_key) or self.having("backs", "email", old_key),
            "foreign_key",
        )
        self.rename(
            old_key,
            new_key,
            users="email",
            backers="email",
            creators="email",
            projects="email",
        )

    def on_rekey_type(self, write):
        old_key, new_key = write["name"], write["new_key"]
        skip_if(not self.get("project_types", old_key), "no_match")
        fail_if(new_key is None, "not_null")
        fail_if(self.get("project_types", new_key), "primary_key")
        self.rename(old_key, new_key, project_types="name", projects="ptype")

    def on_rekey_project(self, write):
        old_key, new_key = write["pid"], write["new_pid"]
        skip_if(not self.get("projects", old_key), "no_match")
        fail_if(new_key is None, "not_null")
        conflicts = (
            self.having(table, "id", new_key)
            for table in ("projects", "rewards", "updates")
        )
        fail_if(any(conflicts), "primary_key")
        fail_if(self.having("backs", "id", old_key), "foreign_key")
        self.rename(old_key, new_key, projects="id", rewards="id", updates="id")

    def on_delete(self, write):
        table = write["target"]
        skip_if(table not in TABLES, "no_match")
        key = key_of(table, row_for(table, write))
        skip_if(key not in self.rows[table], "no_match")
        for fk in TABLES[table].children:
            for child in self.rows[fk.child].values():
                fail_if(
                    tuple(child[column] for column in fk.columns) == key, "foreign_key"
                )
        del self.rows[table][key]
