-- The features of the prepared rows, in table order.
SELECT unnest(range(1, 25)) AS feature_no, unnest([
    'age', 'income', 'loan_amount', 'credit_score', 'months_employed', 'num_credit_lines', 'interest_rate', 'loan_term',
    'dtiratio', 'has_mortgage', 'has_dependents', 'has_co_signer', 'education_doctorate', 'education_secondary',
    'education_vocational', 'employment_type_full_time', 'employment_type_retired', 'employment_type_self_employed',
    'marital_status_married', 'marital_status_single', 'loan_purpose_debt', 'loan_purpose_home_repair',
    'loan_purpose_shop', 'loan_purpose_study']) AS feature_name
