SELECT delivery,
       {category: d.product.category, weight_g: d.product.weight_g,
        volume_cm3: d.product.volume_cm3} AS product,
       {state: d.customer.state} AS customer, {state: d.seller.state} AS seller, payment,
       {score: d.review.score} AS review
FROM order_documents d
