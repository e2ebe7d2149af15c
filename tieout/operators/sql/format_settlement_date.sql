SELECT row_id, settlement_date, strftime(settlement_date, '%-m/%-d/%y') AS rendered,
       (settlement_date - business_date)::INTEGER AS days_off
FROM (
    SELECT row_id, business_date, replace(settlementdate, '-', '/') AS slashed,
           regexp_extract(slashed,
               '^([1-9][0-9]{3})/([0-9]{1,2})/([0-9]{1,2})(?: (?:[01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?$',
               ['y', 'm', 'd']) AS ymd,
           regexp_extract(slashed, '^([0-9]{1,2})/([0-9]{1,2})/([1-9][0-9]{3}|[0-9]{2})$', ['m', 'd', 'y']) AS mdy,
           try_cast(CASE WHEN ymd['y'] <> '' THEN concat_ws('-', ymd['y'], ymd['m'], ymd['d'])
                         WHEN mdy['y'] <> '' THEN concat_ws('-', lpad(mdy['y'], 4, '20'), mdy['m'], mdy['d'])
                    END AS DATE) AS settlement_date
    FROM ledger_feed
)
