-- The orders that are eligible in any search whose period holds them.
SELECT * FROM screened_orders
WHERE has_user AND has_valid_patient AND is_standard AND is_specific AND is_by_person
