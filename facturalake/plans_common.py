"""Column names shared by the run plan and the duplicate operators."""

IDENTITY_COLS = ["tenant_id", "identity_kind", "id_value", "id_number", "id_date", "id_sender", "id_receiver"]
