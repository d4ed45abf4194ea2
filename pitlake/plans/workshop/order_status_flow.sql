SELECT this.status AS from_status, later.status AS to_status, count(*) AS changes,
       avg(epoch(this.valid_to - this.valid_from) / 3600) AS mean_hours,
       max(epoch(this.valid_to - this.valid_from) / 3600) AS max_hours
FROM {{ordens_status_history}} this
JOIN {{ordens_status_history}} later
    ON later.ordem_id = this.ordem_id AND later.run_no = this.run_no + 1
GROUP BY ALL
