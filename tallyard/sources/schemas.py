"""Explicit schemas for the source tables. Readers never use schema inference."""

SCHEMAS = {
    "commission_items": """
        commission_item_id bigint, run_key bigint, account_key bigint, account_group_key bigint,
        rep_key bigint, product_key bigint, commission_item_created_from_item_name string,
        commission_item_net_billed double, commission_item_gross_commission double,
        commission_item_sales_commission double, commission_item_referral_override double,
        commission_item_referral_deduction double, commission_item_gross_profit double,
        commission_item_is_adjusted_rate boolean, commission_item_split_rate double,
        commission_item_sales_commission_rate double, commission_item_raw_sales_commission double,
        commission_item_date_added timestamp_ntz, commission_item_note_for_agents string,
        commission_item_note_for_staff string, commission_item_variable_2471_bill_month string,
        commission_item_variable_4641_master_supplier string
    """,
    "referral_payments": """
        referral_payment_referral_id bigint, referral_payment_commission_item_id bigint,
        run_key bigint, account_key bigint, product_key bigint, rep_key bigint,
        pay_to_agency_key bigint, referral_payment_amount decimal(38,10)
    """,
    "commission_adjustments": """
        commission_adjustment_id bigint, run_key bigint, supplier_key bigint, agency_key bigint,
        commission_adjustment_type_key bigint, commission_adjustment_net_billed string,
        commission_adjustment_gross_commission string,
        commission_adjustment_sales_commission string, commission_adjustment_note_for_staff string,
        commission_adjustment_note string, commission_adjustment_last_modified timestamp_ntz
    """,
    "commission_runs": """
        run_key bigint, run_id string, run_ym string, run_month_name string, run_year int,
        run_is_closed boolean, run_first_day_of_month date, run_last_day_of_month date,
        run_date_opened timestamp_ntz, run_date_closed timestamp_ntz
    """,
    "accounts": """
        account_key bigint, account_id string, account_number string, account_customer_id string,
        account_customer_name string, account_supplier_id string, account_supplier_name string
    """,
    "reps": """
        rep_key bigint, rep_id string, rep_name string, rep_agency_id string,
        rep_agency_name string, rep_agency_group string
    """,
    "agencies": "agency_key bigint, agency_id string, agency_name string, agency_group string",
    "products": """
        product_key bigint, product_id string, product_name string, product_supplier_name string,
        product_supplier_id string
    """,
    "service_suppliers": "supplier_key bigint, supplier_id string, supplier_name string",
    "adjustment_types": """
        commission_adjustment_type_key bigint, commission_adjustment_type_name string
    """,
    "crm_records": """
        record_seq bigint, object_name string, cursor_id bigint, page_no int, page_pos int,
        total_size int, is_last_page boolean, fetched_at timestamp_ntz, payload string
    """,
    "load_history": """
        execution_id string, start_time timestamp_ntz, end_time timestamp_ntz, status string,
        error_message string, metrics_json string
    """,
}
