-- uses: difference_check, normalized_rows, row_disposition
SELECT business_date, difference_check,
       coalesce(-sum(share) FILTER (keyed AND NOT in_scope), 0)::DECIMAL(18,2) AS other_banks,
       coalesce(sum(share) FILTER (NOT keyed AND in_scope AND program IS NOT NULL), 0)::DECIMAL(18,2) AS unkeyed,
       coalesce(sum(share) FILTER (disposition = 'paired'), 0)::DECIMAL(18,2) AS unreported,
       coalesce(-sum(share * (times_reported - 1)) FILTER (disposition = 'reported'), 0)::DECIMAL(18,2)
           AS overreported,
       (drawdown_net - coalesce(sum(share) FILTER (in_scope AND program IS NOT NULL), 0))::DECIMAL(18,2) AS rounding
FROM difference_check
LEFT JOIN (SELECT *,
                  coalesce(bank = 'BankA' OR bin IN (SELECT bin FROM bank_bins WHERE bank = 'BankA'), false) AS in_scope
           FROM normalized_rows JOIN row_disposition USING (side, row_id, business_date)) USING (business_date)
GROUP BY business_date, difference_check, drawdown_net
