SELECT unnest(['category_translation', 'customers', 'order_items', 'payments', 'products', 'reviews',
               'sellers', 'shop_orders']) AS source_name
