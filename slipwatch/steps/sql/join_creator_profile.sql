SELECT order_id, order_kind, creator_provider_type, creator_class, creator_template FROM build_event_table
