-- The stock policy, applied at every supported service level to a table named inputs.
SELECT *,
       current_stock + on_order AS inventory_position,
       ceil(z * demand_std * sqrt(lead_time_days)) AS safety_stock,
       ceil(lead_time_demand + safety_stock) AS reorder_point,
       current_stock / nullif(avg_daily_demand, 0) AS days_of_cover,
       greatest(reorder_point - inventory_position, 0) AS stockout_gap,
       greatest(lead_time_demand - current_stock, 0) AS immediate_shortfall_units,
       greatest(current_stock - demand_60d, 0) AS excess_units,
       greatest(inventory_position - demand_60d, 0) AS incoming_excess_units,
       immediate_shortfall_units > 0 AND on_order > 0 AS receipt_timing_warning,
       CASE WHEN stockout_gap > 0 THEN if(excess_units > 0, 'Watch / volatile', 'Reorder now')
            ELSE if(excess_units > 0, 'Markdown / clear', 'Healthy') END AS flag,
       stockout_gap / greatest(reorder_point, 1) AS stockout_axis,
       excess_units / greatest(demand_60d, 1) AS overstock_axis,
       ceil(greatest(review_demand + safety_stock - inventory_position, 0)) AS target_replenishment_qty,
       if(flag = 'Reorder now', target_replenishment_qty, 0) AS recommended_order_qty,
       if(flag = 'Markdown / clear', floor(excess_units), 0) AS clearance_review_units,
       recommended_order_qty * unit_cost AS order_value,
       excess_units * unit_cost AS excess_inventory_value,
       greatest(lead_time_demand - inventory_position, 0) * price AS lead_time_revenue_exposure,
       immediate_shortfall_units * price AS receipt_delay_revenue_exposure,
       lead_time_revenue_exposure + excess_units * price AS revenue_at_stake,
       CASE WHEN stockout_gap > 0 THEN if(current_stock < lead_time_demand, 1, 2)
            ELSE if(excess_units > 0, 3, 4) END AS urgency,
       ['Critical', 'High', 'Medium', 'Low'][urgency] AS priority,
       CASE WHEN flag = 'Healthy' THEN 'No action; monitor weekly'
            WHEN flag = 'Watch / volatile' THEN flag || ': verify receipts and demand before buying or clearing'
            WHEN flag = 'Markdown / clear'
                THEN 'Review ' || clearance_review_units::HUGEINT || ' units for markdown / clearance; pause ordering'
            WHEN recommended_order_qty = 0 THEN 'Expedite / verify existing on-order stock; no additional order'
            ELSE 'Order ' || recommended_order_qty::HUGEINT || ' units now; verify receipt timing'
       END || if(receipt_timing_warning, '; verify / expedite on-order receipt timing', '') AS action
FROM (SELECT *, unnest([90, 95, 97, 99]) AS service_level_pct,
             unnest([0.90, 0.95, 0.97, 0.99]::DOUBLE[]) AS service_level,
             unnest([1.2816, 1.6449, 1.8808, 2.3263]::DOUBLE[]) AS z
      FROM inputs)
